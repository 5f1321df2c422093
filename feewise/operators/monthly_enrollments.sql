-- Enrolments per month of join date over all students; NULL dates form a NULL month.
SELECT tenant, strftime(date_of_join, '%Y-%m') AS month, COUNT(*) AS enrollments
FROM students GROUP BY 1, 2
