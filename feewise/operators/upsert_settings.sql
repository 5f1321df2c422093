-- Settings after the accepted changes: each change sets only the columns it lists
-- (an explicit NULL clears); accounts without settings get a row with defaults.
WITH r AS (
    SELECT DISTINCT ON (seq) * FROM account_requests WHERE action = 'settings' AND seq IS NOT NULL ORDER BY seq
), v AS (
    SELECT *, regexp_replace(membership_payment, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS p FROM r
), w AS (
    SELECT *, CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN TRY_CAST(round(CAST(p AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS pay,
           COALESCE(list_contains(set_columns, 'membership_payment'), false) AND membership_payment IS NOT NULL
           AND (NOT COALESCE(regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) OR round(TRY_CAST(p AS DECIMAL(38,10)), 2) < 0) AS bad
    FROM v
), l AS (
    SELECT tenant, "user",
           arg_max({'v': email}, seq) FILTER (WHERE list_contains(set_columns, 'email')) AS l_email,
           arg_max({'v': phone}, seq) FILTER (WHERE list_contains(set_columns, 'phone')) AS l_phone,
           arg_max({'v': logo_path}, seq) FILTER (WHERE list_contains(set_columns, 'logo_path')) AS l_logo_path,
           arg_max({'v': membership_plan}, seq) FILTER (WHERE list_contains(set_columns, 'membership_plan')) AS l_membership_plan,
           arg_max({'v': pay}, seq) FILTER (WHERE list_contains(set_columns, 'membership_payment')) AS l_membership_payment,
           arg_max({'v': payment_status}, seq) FILTER (WHERE list_contains(set_columns, 'payment_status')) AS l_payment_status
    FROM w WHERE NOT bad GROUP BY 1, 2
)
SELECT COALESCE(s.tenant, l.tenant) AS tenant, COALESCE(s."user", l."user") AS "user",
       CASE WHEN l.l_email IS NOT NULL THEN l.l_email.v WHEN s.id IS NOT NULL THEN s.email ELSE NULL END AS email,
       CASE WHEN l.l_phone IS NOT NULL THEN l.l_phone.v WHEN s.id IS NOT NULL THEN s.phone ELSE NULL END AS phone,
       CASE WHEN l.l_logo_path IS NOT NULL THEN l.l_logo_path.v WHEN s.id IS NOT NULL THEN s.logo_path ELSE 'image/default_logo.png' END AS logo_path,
       CASE WHEN l.l_membership_plan IS NOT NULL THEN l.l_membership_plan.v WHEN s.id IS NOT NULL THEN s.membership_plan ELSE 'Trial' END AS membership_plan,
       CASE WHEN l.l_membership_payment IS NOT NULL THEN l.l_membership_payment.v WHEN s.id IS NOT NULL THEN s.membership_payment ELSE CAST(0 AS DECIMAL(10,2)) END AS membership_payment,
       CASE WHEN l.l_payment_status IS NOT NULL THEN l.l_payment_status.v WHEN s.id IS NOT NULL THEN s.payment_status ELSE 'inactive' END AS payment_status
FROM settings s FULL OUTER JOIN l ON s.tenant = l.tenant AND s."user" = l."user"
