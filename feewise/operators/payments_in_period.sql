-- Ledger rows of the week of 2026-06-30 (Monday 2026-06-29 to Sunday 2026-07-05), midnight bounds.
SELECT tenant, id, enroll_no, fee_amount, payment_date
FROM payments
WHERE payment_date BETWEEN TIMESTAMP '2026-06-29 00:00:00' AND TIMESTAMP '2026-07-05 00:00:00'
