-- Settings rows with every student limit lifted to the migration value.
SELECT tenant, id, "user", email, payment_status, next_renewal_date,
       CAST(2147483647 AS INTEGER) AS max_students
FROM settings
