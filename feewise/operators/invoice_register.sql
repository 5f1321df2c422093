-- Printable invoice data for invoices whose account has settings.
SELECT i.tenant, i.id, i.invoice_number, s.membership_plan AS current_plan, s.logo_path,
       i.plan_type || ' Membership Subscription' AS description, i.created_at AS due_date,
       i.amount AS total, upper(i.status) AS status_label
FROM invoices i JOIN settings s ON s.tenant = i.tenant AND s."user" = i."user"
