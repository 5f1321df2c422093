-- Fee statement of every student; blank scheme shows N/A.
SELECT tenant, id, enroll_no, name, father_name, course,
       CASE WHEN scheme IS NULL OR scheme = '' THEN 'N/A' ELSE scheme END AS scheme,
       total_fees, fees, balance_fees,
       strftime(date_of_join, '%Y-%m-%d') AS formatted_join_date,
       strftime(date_of_birth, '%Y-%m-%d') AS formatted_birth_date,
       strftime(updated_at, '%Y-%m-%d %H:%M:%S') AS last_updated
FROM students
