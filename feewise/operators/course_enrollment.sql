-- Students per course label of the 2025 intake, and the number of labels per institute.
WITH c AS (
    SELECT tenant, CASE WHEN course IS NULL OR course = '' THEN 'Unknown' ELSE upper(course) END AS course, COUNT(*) AS students
    FROM students WHERE date_of_join BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1, 2
)
SELECT tenant, course, students, COUNT(*) OVER (PARTITION BY tenant) AS total_courses FROM c
