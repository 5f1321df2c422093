-- Payment posting as a recursive fold per student in seq order; a rejected request uses no balance.
WITH RECURSIVE r AS (
    SELECT DISTINCT ON (tenant, seq) * FROM payment_requests WHERE seq IS NOT NULL ORDER BY tenant, seq
), s AS (
    SELECT tenant, upper(enroll_no) AS skey,
           arg_min(CAST(COALESCE(total_fees, 0) AS DECIMAL(20,2)), id) AS total,
           arg_min(CAST(COALESCE(fees, 0) AS DECIMAL(20,2)), id) AS paid0
    FROM students GROUP BY 1, 2
), p AS (
    SELECT r.tenant, r.seq, r.enroll_no, s.total, s.paid0,
           CASE WHEN regexp_full_match(regexp_replace(r.fee_amount, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(round(CAST(regexp_replace(r.fee_amount, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)), 2)
                              AS DECIMAL(10,2)) END AS amount,
           r.bill_number, s.total IS NOT NULL AS known
    FROM r LEFT JOIN s ON s.tenant = r.tenant AND s.skey = upper(r.enroll_no)
), q AS (
    SELECT *,
           CASE WHEN amount IS NULL THEN 'invalid_amount'
                WHEN amount <= 0 THEN 'non_positive_amount'
                WHEN bill_number IS NULL OR regexp_replace(bill_number, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' THEN 'missing_bill_number'
                WHEN NOT known THEN 'unknown_student' END AS pre,
           row_number() OVER (PARTITION BY tenant, upper(enroll_no) ORDER BY seq) AS rn
    FROM p
), f AS (
    SELECT tenant, upper(enroll_no) AS skey, rn, seq,
           CASE WHEN pre IS NULL AND paid0 + amount <= total THEN paid0 + amount ELSE paid0 END AS paid,
           CASE WHEN pre IS NOT NULL THEN pre WHEN paid0 + amount > total THEN 'exceeds_balance' END AS reason
    FROM q WHERE rn = 1 AND known
    UNION ALL
    SELECT q.tenant, f.skey, q.rn, q.seq,
           CASE WHEN q.pre IS NULL AND f.paid + q.amount <= q.total THEN f.paid + q.amount ELSE f.paid END,
           CASE WHEN q.pre IS NOT NULL THEN q.pre WHEN f.paid + q.amount > q.total THEN 'exceeds_balance' END
    FROM f JOIN q ON q.tenant = f.tenant AND upper(q.enroll_no) = f.skey AND q.rn = f.rn + 1
)
SELECT q.tenant, q.seq, q.enroll_no, q.amount,
       CASE WHEN COALESCE(f.reason, q.pre) IS NULL THEN 'accepted' ELSE 'rejected' END AS decision,
       COALESCE(f.reason, q.pre) AS reason,
       CAST(f.paid AS DECIMAL(20,2)) AS paid_after,
       CAST(q.total - f.paid AS DECIMAL(20,2)) AS balance_after
FROM q LEFT JOIN f ON f.tenant = q.tenant AND f.seq = q.seq
