-- Each student's ledger rows, newest first.
SELECT tenant, id, enroll_no,
       CAST(row_number() OVER (PARTITION BY tenant, upper(enroll_no)
                               ORDER BY payment_date DESC, id DESC) AS INTEGER) AS position,
       fee_amount, bill_number, strftime(payment_date, '%Y-%m-%d %H:%M:%S') AS payment_date
FROM payments
