-- Per course label: all-time distinct students, and what students who joined in
-- 2025 paid between 2025-01-01 00:00:00 and 2025-12-31 00:00:00.
WITH s AS (
    SELECT tenant,
           upper(enroll_no) AS skey,
           CASE WHEN course IS NULL OR course = '' THEN 'Unknown' ELSE upper(course) END AS course,
           date_of_join BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AS joined
    FROM students
), perf AS (
    SELECT s.tenant, s.course,
           COUNT(DISTINCT s.skey) AS total_students,
           CAST(COALESCE(SUM(p.fee_amount), 0) AS DECIMAL(20,2)) AS collected
    FROM s
    LEFT JOIN payments p
      ON p.tenant = s.tenant AND upper(p.enroll_no) = s.skey AND s.joined
     AND p.payment_date BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
    GROUP BY s.tenant, s.course
)
SELECT tenant, course, total_students, collected,
       CAST(row_number() OVER (PARTITION BY tenant
                               ORDER BY collected DESC, total_students DESC, course) AS INTEGER) AS position
FROM perf
