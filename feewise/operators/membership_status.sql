-- Subscription class and days remaining per account at 2026-06-30 12:00:00.
WITH d AS (
    SELECT tenant, "user", next_renewal_date,
           floor((epoch_us(next_renewal_date) - epoch_us(TIMESTAMP '2026-06-30 12:00:00')) / 86400000000) AS d,
           COALESCE(updated_at, TIMESTAMP '2026-06-30 12:00:00') + INTERVAL 7 DAY AS te
    FROM settings
)
SELECT tenant, "user",
       CASE WHEN next_renewal_date IS NULL THEN 'trial' WHEN d < 0 THEN 'expired'
            WHEN d <= 7 THEN 'expiring_soon' ELSE 'active' END AS status,
       CAST(CASE WHEN next_renewal_date IS NULL THEN floor((epoch_us(te) - epoch_us(TIMESTAMP '2026-06-30 12:00:00')) / 86400000000)
                 WHEN d < 0 THEN 0 ELSE d END AS INTEGER) AS days_remaining,
       CASE WHEN next_renewal_date IS NULL THEN te END AS trial_end
FROM d
