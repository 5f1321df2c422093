-- Billed, collected and pending amounts of the 2025 intake per registered institute.
SELECT t.tenant,
       CAST(COALESCE(x.tr, 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(COALESCE(x.cr, 0) AS DECIMAL(20,2)) AS collected_revenue,
       CAST(COALESCE(x.tr, 0) - COALESCE(x.cr, 0) AS DECIMAL(21,2)) AS pending_payments
FROM tenants t
LEFT JOIN (
    SELECT tenant, SUM(total_fees) AS tr, SUM(fees) AS cr
    FROM students WHERE date_of_join BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY tenant
) x ON x.tenant = t.tenant
