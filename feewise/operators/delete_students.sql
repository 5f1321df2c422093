-- Students left after the delete requests (keys compared upper-cased and stripped).
SELECT s.tenant, s.id, s.enroll_no, s.fees, s.balance_fees
FROM students s
WHERE NOT EXISTS (
    SELECT 1 FROM student_requests r
    WHERE r.action = 'delete' AND r.tenant = s.tenant
      AND upper(regexp_replace(r.enroll_no, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = upper(s.enroll_no))
