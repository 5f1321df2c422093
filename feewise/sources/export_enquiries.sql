-- Rows of the enquiry export for enquiries created 2025-01-01 to 2025-06-30.
SELECT tenant, id, COALESCE(name, '') AS name, COALESCE(father_name, '') AS father_name,
       COALESCE(mobile_number1, '') AS mobile_number1, COALESCE(mobile_number2, '') AS mobile_number2,
       COALESCE(course_interested, '') AS course_interested,
       COALESCE(strftime(created_at, '%Y-%m-%d'), '') AS created_date
FROM enquiries WHERE CAST(created_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
