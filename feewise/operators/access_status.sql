-- Login decision per registered institute at 2026-06-30 12:00:00.
SELECT t.tenant, t.db_user,
       CASE WHEN s.id IS NULL THEN 'no_settings'
            WHEN s.membership_plan = 'Trial' AND s.trial_end_date IS NOT NULL AND TIMESTAMP '2026-06-30 12:00:00' > s.trial_end_date THEN 'trial_expired'
            WHEN (s.payment_status IS NULL OR s.payment_status <> 'active') AND s.subscription_end_date IS NOT NULL
                 AND TIMESTAMP '2026-06-30 12:00:00' > s.subscription_end_date THEN 'subscription_expired'
            ELSE 'allowed' END AS access
FROM tenants t LEFT JOIN settings s ON s.tenant = t.tenant AND s."user" = t.db_user
