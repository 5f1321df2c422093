-- Student amendments judged against the stored student.
WITH r AS (
    SELECT DISTINCT ON (tenant, seq) * FROM student_requests
    WHERE action = 'amend' AND seq IS NOT NULL ORDER BY tenant, seq
), c AS (
    SELECT tenant, seq,
           upper(regexp_replace(enroll_no, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS skey,
           regexp_replace(mobile_number1, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS m1,
           regexp_replace(mobile_number2, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS m2,
           regexp_replace(total_fees, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
    FROM r
), s AS (
    SELECT tenant, upper(enroll_no) AS skey, arg_min(fees, id) AS fees, true AS found FROM students GROUP BY 1, 2
), d AS (
    SELECT c.*, s.found, COALESCE(s.fees, 0) AS paid,
           CASE WHEN COALESCE(c.t, '') = '' THEN CAST(0 AS DECIMAL(10,2))
                WHEN regexp_full_match(c.t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(CAST(c.t AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))
           END AS total
    FROM c LEFT JOIN s ON s.tenant = c.tenant AND s.skey = c.skey
), e AS (
    SELECT *, CASE WHEN found IS NULL THEN 'unknown_student'
                   WHEN m1 IS NULL OR NOT regexp_full_match(m1, '[0-9]{10}') THEN 'invalid_mobile1'
                   WHEN COALESCE(m2, '') <> '' AND NOT regexp_full_match(m2, '[0-9]{10}') THEN 'invalid_mobile2'
                   WHEN total IS NULL THEN 'invalid_amount'
                   WHEN total < paid THEN 'total_below_paid' END AS reason
    FROM d
)
SELECT tenant, seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS decision, reason,
       total AS total_fees,
       CASE WHEN reason IS NULL THEN CAST(total - paid AS DECIMAL(10,2)) END AS balance_fees
FROM e
