-- The periodic report for the day, week and month of 30 June 2026.
WITH w AS (
    SELECT * FROM (VALUES ('day', TIMESTAMP '2026-06-30', TIMESTAMP '2026-06-30', '30 Jun 2026'),
                          ('week', TIMESTAMP '2026-06-29', TIMESTAMP '2026-07-05', '29 Jun 2026 to 05 Jul 2026'),
                          ('month', TIMESTAMP '2026-06-01', TIMESTAMP '2026-06-30', '01 Jun 2026 to 30 Jun 2026')) v(period, a, b, date_range)
), perf AS (
    SELECT w.period, s.tenant, upper(s.course) AS course, COUNT(DISTINCT upper(s.enroll_no)) AS students, COALESCE(SUM(p.fee_amount), 0) AS collected
    FROM students s CROSS JOIN w
    LEFT JOIN payments p ON p.tenant = s.tenant AND upper(p.enroll_no) = upper(s.enroll_no) AND p.payment_date BETWEEN w.a AND w.b
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY period, tenant ORDER BY collected DESC, students DESC, course NULLS FIRST) AS rc,
              row_number() OVER (PARTITION BY period, tenant ORDER BY students DESC, collected DESC, course NULLS FIRST) AS rs
    FROM perf
), sums AS (
    SELECT period, tenant, SUM(students) AS n, SUM(collected) AS c FROM perf GROUP BY ALL
)
SELECT t.tenant, w.period, w.date_range, CAST(COALESCE(z.n, 0) AS BIGINT) AS total_students,
       CAST(COALESCE(z.c, 0) AS DECIMAL(20,2)) AS total_collected,
       CASE WHEN x.tenant IS NULL THEN 'None' ELSE x.course END AS top_course_by_collected, CAST(COALESCE(x.collected, 0) AS DECIMAL(20,2)) AS top_collected,
       CASE WHEN y.tenant IS NULL THEN 'None' ELSE y.course END AS top_course_by_students, COALESCE(y.students, 0) AS top_students
FROM (SELECT DISTINCT tenant FROM tenants) t CROSS JOIN w
LEFT JOIN sums z ON z.tenant = t.tenant AND z.period = w.period
LEFT JOIN ranked x ON x.tenant = t.tenant AND x.period = w.period AND x.rc = 1
LEFT JOIN ranked y ON y.tenant = t.tenant AND y.period = w.period AND y.rs = 1
