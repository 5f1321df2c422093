-- Distinct payment requests with their balance-free verdict and number of copies.
WITH g AS (
    SELECT tenant, seq, COUNT(*) AS copies, any_value(enroll_no) AS enroll_no,
           any_value(bill_number) AS bill_number,
           any_value(regexp_replace(fee_amount, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS amt
    FROM payment_requests WHERE seq IS NOT NULL GROUP BY 1, 2
), p AS (
    SELECT *, CASE WHEN regexp_full_match(amt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN TRY_CAST(round(CAST(amt AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS amount
    FROM g
)
SELECT tenant, seq, amount,
       CASE WHEN amount IS NULL THEN 'invalid_amount'
            WHEN amount <= 0 THEN 'non_positive_amount'
            WHEN bill_number IS NULL OR regexp_replace(bill_number, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' THEN 'missing_bill_number'
            WHEN NOT EXISTS (SELECT 1 FROM students s WHERE s.tenant = p.tenant AND upper(s.enroll_no) = upper(p.enroll_no))
                 THEN 'unknown_student'
            ELSE 'valid' END AS status,
       copies
FROM p
