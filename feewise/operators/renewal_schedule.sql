-- Plan, state, period and days left per registered institute at 2026-06-30 12:00:00.
WITH j AS (
    SELECT t.tenant, s.id AS sid, s.membership_plan AS plan, s.created_at, s.updated_at,
           CASE WHEN s.membership_plan = 'Trial' THEN s.updated_at
                WHEN s.membership_plan = 'Monthly' THEN s.updated_at + INTERVAL 30 DAY
                ELSE s.updated_at + INTERVAL 365 DAY END AS pend
    FROM tenants t LEFT JOIN settings s ON s.tenant = t.tenant AND s."user" = t.db_user
)
SELECT tenant,
       CASE WHEN sid IS NULL OR updated_at IS NULL THEN NULL ELSE plan END AS plan,
       CASE WHEN sid IS NULL OR updated_at IS NULL THEN 'Pending'
            WHEN plan = 'Trial' THEN CASE WHEN TIMESTAMP '2026-06-30 12:00:00' > updated_at THEN 'Trial Expired' ELSE 'Trial Active' END
            ELSE CASE WHEN TIMESTAMP '2026-06-30 12:00:00' > updated_at THEN 'Expired' ELSE 'Active' END END AS status,
       CASE WHEN sid IS NULL OR updated_at IS NULL THEN NULL
            WHEN plan = 'Trial' THEN created_at ELSE updated_at END AS period_start,
       CASE WHEN sid IS NULL OR updated_at IS NULL THEN NULL ELSE pend END AS period_end,
       CAST(CASE WHEN sid IS NULL OR updated_at IS NULL OR plan = 'Trial' THEN NULL
                 ELSE floor((epoch_us(pend) - epoch_us(TIMESTAMP '2026-06-30 12:00:00')) / 86400000000) END AS INTEGER) AS days_left
FROM j
