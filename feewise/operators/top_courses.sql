-- Leading course labels of the 2025 course performance per registered institute.
WITH s AS (
    SELECT tenant, upper(enroll_no) AS skey, CASE WHEN course IS NULL OR course = '' THEN 'Unknown' ELSE upper(course) END AS course,
           date_of_join BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AS joined
    FROM students
), perf AS (
    SELECT s.tenant, s.course, COUNT(DISTINCT s.skey) AS total_students,
           COALESCE(SUM(p.fee_amount), 0) AS collected
    FROM s LEFT JOIN payments p
      ON p.tenant = s.tenant AND upper(p.enroll_no) = s.skey AND s.joined
     AND p.payment_date BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
    GROUP BY s.tenant, s.course
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY collected DESC, total_students DESC, course) AS rc,
              row_number() OVER (PARTITION BY tenant ORDER BY total_students DESC, collected DESC, course) AS rs
    FROM perf
)
SELECT t.tenant,
       CASE WHEN a.tenant IS NULL THEN 'None' ELSE a.course END AS top_course_by_collected,
       CAST(COALESCE(a.collected, 0) AS DECIMAL(20,2)) AS top_collected,
       CASE WHEN b.tenant IS NULL THEN 'None' ELSE b.course END AS top_course_by_students,
       CAST(COALESCE(b.total_students, 0) AS BIGINT) AS top_students
FROM tenants t
LEFT JOIN ranked a ON a.tenant = t.tenant AND a.rc = 1
LEFT JOIN ranked b ON b.tenant = t.tenant AND b.rs = 1
