-- Accounts active, started, returned and lapsed per month; every month is checked against every term.
WITH months AS (
    SELECT CAST(m AS TIMESTAMP) AS m FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) t(m)
), terms AS (
    SELECT tenant, "user", created_at AS a,
           created_at + CASE WHEN lower(plan_type) = 'monthly' THEN INTERVAL 30 DAY ELSE INTERVAL 365 DAY END AS b
    FROM invoices WHERE status = 'success' AND created_at IS NOT NULL
), active AS (
    SELECT DISTINCT m, tenant, "user" FROM months JOIN terms ON a < m + INTERVAL 1 MONTH AND b > m
), marked AS (
    SELECT m.m, x.tenant, x."user",
           EXISTS (SELECT 1 FROM active y WHERE y.m = m.m AND y.tenant = x.tenant AND y."user" = x."user") AS now,
           EXISTS (SELECT 1 FROM active y WHERE y.m = m.m - INTERVAL 1 MONTH AND y.tenant = x.tenant AND y."user" = x."user") AS last,
           EXISTS (SELECT 1 FROM active y WHERE y.m < m.m AND y.tenant = x.tenant AND y."user" = x."user") AS ever
    FROM months m, (SELECT DISTINCT tenant, "user" FROM terms) x
)
SELECT strftime(m, '%Y-%m') AS month,
       COUNT(*) FILTER (WHERE now) AS active,
       COUNT(*) FILTER (WHERE now AND NOT ever) AS started,
       COUNT(*) FILTER (WHERE now AND ever AND NOT last) AS returned,
       COUNT(*) FILTER (WHERE last AND NOT now) AS lapsed
FROM marked WHERE m >= TIMESTAMP '2021-01-01' GROUP BY m
