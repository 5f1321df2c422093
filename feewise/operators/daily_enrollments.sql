-- New enrolments and billed amount per join date over all students.
SELECT tenant, date_of_join, COUNT(*) AS new_enrollments,
       CAST(COALESCE(SUM(total_fees), 0) AS DECIMAL(20,2)) AS billed
FROM students GROUP BY tenant, date_of_join
