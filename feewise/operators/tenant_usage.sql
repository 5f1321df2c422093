-- Registered institutes with plan, payment status, students and enquiries.
SELECT t.tenant, t.db_user, s.membership_plan, s.payment_status,
       CAST(COALESCE((SELECT COUNT(*) FROM students x WHERE x.tenant = t.tenant), 0) AS BIGINT) AS student_count,
       CAST(COALESCE((SELECT COUNT(*) FROM enquiries e WHERE e.tenant = t.tenant), 0) AS BIGINT) AS info_count
FROM tenants t LEFT JOIN settings s ON s.tenant = t.tenant AND s."user" = t.db_user
