-- Successful subscription revenue per month and plan type.
SELECT strftime(created_at, '%Y-%m') AS month, plan_type, COUNT(*) AS invoices,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS amount, COUNT(DISTINCT tenant) AS institutes
FROM invoices WHERE status = 'success' GROUP BY 1, 2
