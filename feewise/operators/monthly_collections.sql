-- Amount collected per month of payment date, 2025-01-01 00:00:00 to 2025-12-31 00:00:00.
SELECT tenant, strftime(payment_date, '%Y-%m') AS month,
       CAST(SUM(fee_amount) AS DECIMAL(20,2)) AS collected
FROM payments WHERE payment_date BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00' GROUP BY 1, 2
