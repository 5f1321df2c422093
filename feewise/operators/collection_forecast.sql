-- Balances at the start of each month, summed over students one by one, then carried forward at the past rate.
WITH months AS (
    SELECT CAST(m AS TIMESTAMP) AS m FROM generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH) t(m)
), owed AS (
    SELECT m, s.tenant, greatest(COALESCE(s.total_fees, 0) - COALESCE(SUM(p.fee_amount) FILTER (WHERE p.payment_date < m), 0), 0) AS at_start,
           greatest(COALESCE(s.total_fees, 0) - COALESCE(SUM(p.fee_amount) FILTER (WHERE p.payment_date < m + INTERVAL 1 MONTH), 0), 0) AS at_end
    FROM months JOIN students s ON s.date_of_join IS NULL OR s.date_of_join < m
    LEFT JOIN payments p ON p.tenant = s.tenant AND upper(p.enroll_no) = upper(s.enroll_no)
    GROUP BY m, s.tenant, s.id, s.total_fees
), past AS (
    SELECT t.tenant, m, COALESCE(SUM(at_start), 0) AS due, COALESCE(SUM(at_start - at_end), 0) AS got
    FROM (SELECT DISTINCT tenant FROM tenants) t CROSS JOIN months LEFT JOIN owed USING (tenant, m) GROUP BY ALL
), rates AS (
    SELECT tenant, CASE WHEN SUM(due) > 0 THEN CAST(SUM(got) AS DOUBLE) / CAST(SUM(due) AS DOUBLE) ELSE 0.0 END AS rate
    FROM past WHERE m < TIMESTAMP '2026-07-01' GROUP BY tenant
), v AS (
    SELECT tenant, m, CAST(due AS DOUBLE) AS due, CASE WHEN m < TIMESTAMP '2026-07-01' THEN got END AS got FROM past
    UNION ALL
    SELECT tenant, m + k * INTERVAL 1 MONTH, CAST(due AS DOUBLE) * pow(1 - rate, k), NULL
    FROM past JOIN rates USING (tenant), generate_series(1, 5) t(k) WHERE m = TIMESTAMP '2026-07-01'
)
SELECT tenant, strftime(m, '%Y-%m') AS month, due AS balance_due, CAST(got AS DECIMAL(20,2)) AS collected, rate AS collection_rate, due * rate AS expected
FROM v JOIN rates USING (tenant)
