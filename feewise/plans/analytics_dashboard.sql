-- Dashboard figures for 2025 per registered institute, as separate queries joined together.
WITH s AS (
    SELECT tenant, upper(enroll_no) AS skey, CASE WHEN course IS NULL OR course = '' THEN 'Unknown' ELSE upper(course) END AS course, date_of_join BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AS joined,
           total_fees, fees, balance_fees
    FROM students
), cohort AS (
    SELECT tenant, COUNT(*) AS total_students,
           COUNT(*) FILTER (WHERE balance_fees = 0) AS fully_paid,
           COUNT(*) FILTER (WHERE balance_fees > 0) AS pending,
           SUM(total_fees) AS billed, SUM(fees) AS collected, COUNT(DISTINCT course) AS courses
    FROM s WHERE joined GROUP BY tenant
), active AS (
    SELECT tenant, COUNT(DISTINCT skey) AS n FROM s
    WHERE joined OR EXISTS (SELECT 1 FROM payments p WHERE p.tenant = s.tenant
                            AND upper(p.enroll_no) = s.skey AND p.payment_date BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00')
    GROUP BY tenant
), perf AS (
    SELECT s.tenant, s.course, COUNT(DISTINCT s.skey) AS total_students,
           COALESCE(SUM(p.fee_amount), 0) AS collected
    FROM s LEFT JOIN payments p
      ON p.tenant = s.tenant AND upper(p.enroll_no) = s.skey AND s.joined AND p.payment_date BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
    GROUP BY s.tenant, s.course
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY collected DESC, total_students DESC, course) AS rc,
              row_number() OVER (PARTITION BY tenant ORDER BY total_students DESC, collected DESC, course) AS rs
    FROM perf
)
SELECT t.tenant,
       CAST(COALESCE(c.total_students, 0) AS BIGINT) AS total_students,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS active_learners,
       CAST(COALESCE(c.total_students, 0) - COALESCE(a.n, 0) AS BIGINT) AS inactive_learners,
       CAST(COALESCE(c.courses, 0) AS BIGINT) AS total_courses,
       CAST(COALESCE(c.fully_paid, 0) AS BIGINT) AS fully_paid_count,
       CAST(COALESCE(c.pending, 0) AS BIGINT) AS pending_count,
       CAST(COALESCE(c.billed, 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(COALESCE(c.collected, 0) AS DECIMAL(20,2)) AS collected_revenue,
       CAST(COALESCE(c.billed, 0) - COALESCE(c.collected, 0) AS DECIMAL(21,2)) AS pending_payments,
       CASE WHEN rc.tenant IS NULL THEN 'None' ELSE rc.course END AS top_course_by_collected,
       CAST(COALESCE(rc.collected, 0) AS DECIMAL(20,2)) AS top_collected,
       CASE WHEN rs.tenant IS NULL THEN 'None' ELSE rs.course END AS top_course_by_students,
       CAST(COALESCE(rs.total_students, 0) AS BIGINT) AS top_students
FROM tenants t
LEFT JOIN cohort c ON c.tenant = t.tenant
LEFT JOIN active a ON a.tenant = t.tenant
LEFT JOIN ranked rc ON rc.tenant = t.tenant AND rc.rc = 1
LEFT JOIN ranked rs ON rs.tenant = t.tenant AND rs.rs = 1
