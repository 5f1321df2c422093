-- Totals and leaders of the 2025 per-course period collections per registered institute.
WITH perf AS (
    SELECT s.tenant, upper(s.course) AS course,
           COUNT(DISTINCT upper(s.enroll_no)) AS total_students,
           COALESCE(SUM(p.fee_amount), 0) AS collected
    FROM students s
    LEFT JOIN payments p
      ON p.tenant = s.tenant AND upper(p.enroll_no) = upper(s.enroll_no)
     AND p.payment_date BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
    GROUP BY s.tenant, upper(s.course)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY collected DESC, total_students DESC, course NULLS FIRST) AS rc,
              row_number() OVER (PARTITION BY tenant ORDER BY total_students DESC, collected DESC, course NULLS FIRST) AS rs
    FROM perf
), sums AS (
    SELECT tenant, SUM(total_students) AS ts, SUM(collected) AS tc FROM perf GROUP BY tenant
)
SELECT t.tenant,
       CAST(COALESCE(x.ts, 0) AS BIGINT) AS total_students,
       CAST(COALESCE(x.tc, 0) AS DECIMAL(20,2)) AS total_collected,
       CASE WHEN a.tenant IS NULL THEN 'None' ELSE a.course END AS top_course_by_collected,
       CAST(COALESCE(a.collected, 0) AS DECIMAL(20,2)) AS top_collected,
       CASE WHEN b.tenant IS NULL THEN 'None' ELSE b.course END AS top_course_by_students,
       CAST(COALESCE(b.total_students, 0) AS BIGINT) AS top_students
FROM tenants t
LEFT JOIN sums x ON x.tenant = t.tenant
LEFT JOIN ranked a ON a.tenant = t.tenant AND a.rc = 1
LEFT JOIN ranked b ON b.tenant = t.tenant AND b.rs = 1
