-- Institutes whose access at 2026-06-30 12:00:00 doesn't agree with the time they paid for.
WITH state AS (
    SELECT t.tenant, s.trial_end_date,
           CASE WHEN s.id IS NULL THEN 'no_settings'
                WHEN s.membership_plan = 'Trial' AND TIMESTAMP '2026-06-30 12:00:00' > s.trial_end_date THEN 'trial_expired'
                WHEN s.payment_status IS DISTINCT FROM 'active' AND TIMESTAMP '2026-06-30 12:00:00' > s.subscription_end_date THEN 'subscription_expired'
                ELSE 'allowed' END AS access,
           (SELECT max(i.created_at + CASE WHEN lower(i.plan_type) = 'monthly' THEN INTERVAL 30 DAY ELSE INTERVAL 365 DAY END)
            FROM invoices i WHERE i.tenant = t.tenant AND i."user" = t.db_user AND i.status = 'success'
              AND i.created_at <= TIMESTAMP '2026-06-30 12:00:00') AS paid_until
    FROM tenants t LEFT JOIN settings s ON s.tenant = t.tenant AND s."user" = t.db_user
), covered AS (
    SELECT *, CASE WHEN paid_until IS NULL THEN trial_end_date WHEN trial_end_date IS NULL THEN paid_until
                   ELSE greatest(paid_until, trial_end_date) END AS covered_until
    FROM state
), issues AS (
    SELECT *, CASE WHEN access = 'allowed' AND (covered_until IS NULL OR covered_until < TIMESTAMP '2026-06-30 12:00:00') THEN 'unpaid_access'
                   WHEN access <> 'allowed' AND covered_until >= TIMESTAMP '2026-06-30 12:00:00' THEN 'paid_but_blocked' END AS issue
    FROM covered
)
SELECT i.tenant, i.issue, i.access, i.covered_until, count(p.id) AS payments_since,
       CAST(coalesce(sum(p.fee_amount), 0) AS DECIMAL(20,2)) AS collected_since
FROM issues i LEFT JOIN payments p ON p.tenant = i.tenant AND p.payment_date <= TIMESTAMP '2026-06-30 12:00:00'
  AND (i.covered_until IS NULL OR p.payment_date > i.covered_until)
WHERE i.issue IS NOT NULL
GROUP BY i.tenant, i.issue, i.access, i.covered_until
