-- Pending PYTHON enquiries created in 2025, newest first.
SELECT tenant, id,
       CAST(row_number() OVER (PARTITION BY tenant ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER) AS position,
       name, mobile_number1, course_interested, status, created_at
FROM enquiries
WHERE upper(course_interested) = 'PYTHON' AND upper(status) = 'PENDING'
  AND CAST(created_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
