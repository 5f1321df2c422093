-- Course report totals of the 2025 intake per registered institute.
SELECT t.tenant,
       CAST(COALESCE(x.tr, 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(COALESCE(x.n, 0) AS BIGINT) AS total_students,
       CAST(COALESCE(x.ac, 0) AS BIGINT) AS active_courses,
       CASE WHEN COALESCE(x.n, 0) > 0 THEN CAST(COALESCE(x.tr, 0) AS DOUBLE) / x.n ELSE 0.0 END
           AS avg_fee_per_student
FROM tenants t
LEFT JOIN (
    SELECT tenant, SUM(total_fees) AS tr, COUNT(*) AS n, COUNT(DISTINCT CASE WHEN course IS NULL OR course = '' THEN 'Unknown' ELSE upper(course) END) AS ac
    FROM students WHERE date_of_join BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY tenant
) x ON x.tenant = t.tenant
