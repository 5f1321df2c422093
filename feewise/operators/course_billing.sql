-- Students and billed amount per course label of the 2025 intake.
SELECT tenant, CASE WHEN course IS NULL OR course = '' THEN 'Unknown' ELSE upper(course) END AS course, COUNT(*) AS total_students,
       CAST(COALESCE(SUM(total_fees), 0) AS DECIMAL(20,2)) AS billed
FROM students WHERE date_of_join BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1, 2
