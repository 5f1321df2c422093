-- 2025 collections and enrolments per month present in either, zero-filled.
WITH c AS (
    SELECT tenant, strftime(payment_date, '%Y-%m') AS month, SUM(fee_amount) AS collected
    FROM payments WHERE payment_date BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00' GROUP BY 1, 2
), e AS (
    SELECT tenant, strftime(date_of_join, '%Y-%m') AS month, COUNT(*) AS n
    FROM students WHERE date_of_join BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1, 2
)
SELECT COALESCE(c.tenant, e.tenant) AS tenant,
       COALESCE(c.month, e.month) AS month,
       strftime(strptime(COALESCE(c.month, e.month) || '-01', '%Y-%m-%d'), '%b %Y') AS label,
       CAST(COALESCE(c.collected, 0) AS DECIMAL(20,2)) AS collected,
       CAST(COALESCE(e.n, 0) AS BIGINT) AS enrollments
FROM c FULL OUTER JOIN e ON c.tenant = e.tenant AND c.month = e.month
