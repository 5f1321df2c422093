-- Each account's invoices, newest first.
SELECT tenant, id, "user",
       CAST(row_number() OVER (PARTITION BY tenant, "user" ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER) AS position,
       order_id, payment_id, amount, status, plan_type, invoice_number
FROM invoices
