-- Volumes per request log and institute; rows without seq are not counted.
SELECT 'payment_requests' AS log, tenant, COUNT(*) AS rows_read, COUNT(DISTINCT seq) AS requests,
       COUNT(*) - COUNT(DISTINCT seq) AS copies_dropped, MIN(seq) AS first_seq, MAX(seq) AS last_seq
FROM payment_requests WHERE seq IS NOT NULL GROUP BY tenant
UNION ALL
SELECT 'student_requests', tenant, COUNT(*), COUNT(DISTINCT seq), COUNT(*) - COUNT(DISTINCT seq), MIN(seq), MAX(seq)
FROM student_requests WHERE seq IS NOT NULL GROUP BY tenant
UNION ALL
SELECT 'enquiry_requests', tenant, COUNT(*), COUNT(DISTINCT seq), COUNT(*) - COUNT(DISTINCT seq), MIN(seq), MAX(seq)
FROM enquiry_requests WHERE seq IS NOT NULL GROUP BY tenant
UNION ALL
SELECT 'signups', CAST(NULL AS VARCHAR), COUNT(*), COUNT(DISTINCT seq), COUNT(*) - COUNT(DISTINCT seq), MIN(seq), MAX(seq)
FROM signups WHERE seq IS NOT NULL
UNION ALL
SELECT 'account_requests', tenant, COUNT(*), COUNT(DISTINCT seq), COUNT(*) - COUNT(DISTINCT seq), MIN(seq), MAX(seq)
FROM account_requests WHERE seq IS NOT NULL GROUP BY tenant
