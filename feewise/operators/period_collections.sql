-- Per upper-cased course (NULL and '' kept as groups): all-time distinct students
-- and every payment of theirs between 2025-01-01 00:00:00 and 2025-12-31 00:00:00.
SELECT s.tenant, upper(s.course) AS course,
       COUNT(DISTINCT upper(s.enroll_no)) AS total_students,
       CAST(COALESCE(SUM(p.fee_amount), 0) AS DECIMAL(20,2)) AS collected
FROM students s
LEFT JOIN payments p
  ON p.tenant = s.tenant AND upper(p.enroll_no) = upper(s.enroll_no)
 AND p.payment_date BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
GROUP BY s.tenant, upper(s.course)
