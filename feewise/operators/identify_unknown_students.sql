-- Requests that name no student, with the nearest enrolment number of the institute at distance 0 or 1.
WITH requests AS (
    SELECT DISTINCT tenant, 'payment' AS log, seq, enroll_no, upper(enroll_no) AS k FROM payment_requests
    UNION ALL
    SELECT DISTINCT tenant, 'student', seq, enroll_no,
           upper(regexp_replace(enroll_no, '^[\s\x{b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
    FROM student_requests WHERE action IN ('amend', 'delete')
), missing AS (
    SELECT tenant, log, seq,
           upper(regexp_replace(enroll_no, '[\s\x{b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g')) AS n
    FROM requests r
    WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.tenant = r.tenant AND upper(s.enroll_no) = r.k)
), held AS (
    SELECT tenant, enroll_no,
           upper(regexp_replace(enroll_no, '[\s\x{b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g')) AS n
    FROM students
), pairs AS (
    SELECT m.tenant, m.log, m.seq, h.enroll_no, damerau_levenshtein(m.n, h.n) AS changes
    FROM missing m JOIN held h ON h.tenant = m.tenant AND abs(length(h.n) - length(m.n)) <= 1
    WHERE m.n <> '' AND damerau_levenshtein(m.n, h.n) <= 1
), nearest AS (
    SELECT *, min(changes) OVER (PARTITION BY tenant, log, seq) AS best FROM pairs
), found AS (
    SELECT tenant, log, seq, best, count(*) AS candidates, max(enroll_no) AS enroll_no
    FROM nearest WHERE changes = best GROUP BY tenant, log, seq, best
)
SELECT m.tenant, m.log, m.seq, CAST(f.best AS INTEGER) AS changes, coalesce(f.candidates, 0) AS candidates,
       CASE WHEN f.candidates = 1 THEN f.enroll_no END AS suggested_enroll_no
FROM missing m LEFT JOIN found f ON f.tenant = m.tenant AND f.log = m.log AND f.seq = m.seq
