-- Learners of 2025 per registered institute; active means joined in 2025 or paid in it.
WITH s AS (
    SELECT tenant, upper(enroll_no) AS skey, date_of_join BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AS joined FROM students
), agg AS (
    SELECT tenant,
           COUNT(*) FILTER (WHERE joined) AS total_students,
           COUNT(DISTINCT skey) FILTER (WHERE joined OR EXISTS (
               SELECT 1 FROM payments p
               WHERE p.tenant = s.tenant AND upper(p.enroll_no) = s.skey
                 AND p.payment_date BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00')) AS active,
           COUNT(*) AS all_students
    FROM s GROUP BY tenant
)
SELECT t.tenant,
       CAST(COALESCE(total_students, 0) AS BIGINT) AS total_students,
       CAST(COALESCE(active, 0) AS BIGINT) AS active_learners,
       CAST(COALESCE(total_students, 0) - COALESCE(active, 0) AS BIGINT) AS inactive_learners,
       CAST(COALESCE(all_students, 0) - COALESCE(active, 0) AS BIGINT) AS dormant_learners
FROM tenants t LEFT JOIN agg a ON a.tenant = t.tenant
