-- Enquiries by people who enquired more than once at the same institute.
WITH e AS (
    SELECT tenant, id, created_at,
           upper(regexp_replace(name, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS person_name,
           regexp_replace(mobile_number1, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS person_mobile
    FROM enquiries
), g AS (
    SELECT tenant, person_name, person_mobile, COUNT(*) AS enquiries,
           arg_min(id, (created_at, id)) AS first_id
    FROM e WHERE person_name IS NOT NULL AND upper(person_mobile) NOT IN ('', 'NONE', '0000000000')
    GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
)
SELECT e.tenant, e.id, e.person_name, e.person_mobile, e.created_at, g.enquiries, g.first_id,
       e.id = g.first_id AS is_first
FROM e JOIN g USING (tenant, person_name, person_mobile)
