-- Students named by amendment requests, with ISO join and birth dates.
SELECT s.tenant, s.id, s.enroll_no, s.name, s.course, s.total_fees, s.fees,
       strftime(s.date_of_join, '%Y-%m-%d') AS date_of_join_text,
       strftime(s.date_of_birth, '%Y-%m-%d') AS date_of_birth_text
FROM students s
WHERE EXISTS (
    SELECT 1 FROM student_requests r
    WHERE r.action = 'amend' AND r.tenant = s.tenant
      AND upper(regexp_replace(r.enroll_no, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
          = upper(s.enroll_no))
