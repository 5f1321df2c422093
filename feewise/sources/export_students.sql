-- Rows of the PYTHON student export, NULL text as empty.
SELECT tenant, id, COALESCE(name, '') AS name, COALESCE(mobile_number1, '') AS mobile_number1,
       COALESCE(mobile_number2, '') AS mobile_number2, COALESCE(course, '') AS course,
       COALESCE(strftime(created_at, '%Y-%m-%d'), '') AS created_date
FROM students WHERE upper(course) = 'PYTHON'
