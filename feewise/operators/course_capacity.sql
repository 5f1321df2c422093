-- Enrolments per course and month, with everybody who joined by then, against the institute's student limit.
WITH s AS (
    SELECT tenant, CASE WHEN course IS NULL OR course = '' THEN 'Unknown' ELSE upper(course) END AS course, strftime(date_of_join, '%Y-%m') AS month
    FROM students WHERE tenant IN (SELECT tenant FROM tenants)
), g AS (
    SELECT tenant, course, month, COUNT(*) AS enrollments FROM s WHERE month IS NOT NULL GROUP BY ALL
), c AS (
    SELECT g.*,
           (SELECT COUNT(*) FROM s WHERE s.tenant = g.tenant AND s.course = g.course AND (s.month IS NULL OR s.month <= g.month)) AS course_students,
           (SELECT COUNT(*) FROM s WHERE s.tenant = g.tenant AND (s.month IS NULL OR s.month <= g.month)) AS institute_students,
           (SELECT MIN(x.max_students) FROM settings x JOIN tenants t ON t.tenant = x.tenant AND t.db_user = x."user"
            WHERE x.tenant = g.tenant) AS student_limit
    FROM g
)
SELECT *, institute_students > student_limit AS over_limit FROM c
