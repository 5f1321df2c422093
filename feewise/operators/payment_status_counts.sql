-- Fully paid and pending students of the 2025 intake per registered institute.
SELECT t.tenant,
       CAST(COALESCE(x.f, 0) AS BIGINT) AS fully_paid_count,
       CAST(COALESCE(x.p, 0) AS BIGINT) AS pending_count
FROM tenants t
LEFT JOIN (
    SELECT tenant, COUNT(*) FILTER (WHERE balance_fees = 0) AS f,
           COUNT(*) FILTER (WHERE balance_fees > 0) AS p
    FROM students WHERE date_of_join BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY tenant
) x ON x.tenant = t.tenant
