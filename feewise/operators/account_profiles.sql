-- Settings per registered institute, defaults when the account has no settings row.
SELECT t.tenant, t.db_user,
       CASE WHEN s.id IS NULL THEN 'Trial' ELSE s.membership_plan END AS membership_plan,
       CAST(CASE WHEN s.id IS NULL THEN 0 ELSE s.membership_payment END AS DECIMAL(10,2)) AS membership_payment,
       CASE WHEN s.id IS NULL THEN 'inactive' ELSE s.payment_status END AS payment_status,
       CASE WHEN s.logo_path IS NULL OR s.logo_path = '' THEN 'image/default_logo.png' ELSE s.logo_path END AS logo_path,
       s.id IS NULL AS is_new_user
FROM tenants t LEFT JOIN settings s ON s.tenant = t.tenant AND s."user" = t.db_user
