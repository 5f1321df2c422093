-- Students of registered institutes only, values as stored.
SELECT tenant, id, enroll_no, course, name, date_of_join, net_fees, total_fees, fees, balance_fees, created_at
FROM students s WHERE EXISTS (SELECT 1 FROM tenants t WHERE t.tenant = s.tenant)
