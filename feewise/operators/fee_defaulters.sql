-- Students owing money with no payment in the 30 days before 2026-06-30 12:00:00.
WITH l AS (
    SELECT tenant, upper(enroll_no) AS skey, MAX(payment_date) AS last_payment_date
    FROM payments WHERE payment_date <= TIMESTAMP '2026-06-30 12:00:00' GROUP BY 1, 2
)
SELECT s.tenant, s.id, s.enroll_no, s.name, s.course, s.balance_fees, l.last_payment_date,
       CAST(floor((epoch_us(TIMESTAMP '2026-06-30 12:00:00') - epoch_us(l.last_payment_date)) / 86400000000) AS INTEGER)
           AS days_since_payment
FROM students s LEFT JOIN l ON l.tenant = s.tenant AND l.skey = upper(s.enroll_no)
WHERE s.balance_fees > 0
  AND (l.last_payment_date IS NULL OR l.last_payment_date < TIMESTAMP '2026-05-31 12:00:00')
