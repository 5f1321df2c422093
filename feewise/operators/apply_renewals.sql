-- One row per confirmed renewal payment: plan, price, renewal date and invoice number.
WITH r AS (
    SELECT DISTINCT seq, submitted_at, tenant, "user", plan, payment_id
    FROM account_requests WHERE action = 'renew' AND seq IS NOT NULL
)
SELECT seq, tenant, "user",
       CASE WHEN plan = 'monthly' THEN 'Monthly' ELSE 'Yearly' END AS plan_type,
       CAST(CASE WHEN plan = 'monthly' THEN 699.00 ELSE 7999.00 END AS DECIMAL(10,2)) AS amount,
       submitted_at + CASE WHEN plan = 'monthly' THEN INTERVAL 30 DAY ELSE INTERVAL 365 DAY END AS next_renewal_date,
       'INV-' || strftime(submitted_at, '%Y%m%d') || '-' || upper(substr(payment_id, 1, 6)) AS invoice_number,
       EXISTS (SELECT 1 FROM settings s WHERE s.tenant = r.tenant AND s."user" = r."user") AS settings_matched
FROM r
