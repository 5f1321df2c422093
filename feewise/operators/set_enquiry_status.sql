-- Enquiries with the status of their latest non-empty status request.
WITH r AS (
    SELECT DISTINCT tenant, seq, TRY_CAST(regexp_replace(id, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) AS id,
           status, submitted_at
    FROM enquiry_requests WHERE action = 'status' AND status IS NOT NULL AND status <> ''
), last AS (
    SELECT tenant, id, arg_max(status, seq) AS status, arg_max(submitted_at, seq) AS at
    FROM r WHERE id IS NOT NULL GROUP BY 1, 2
)
SELECT e.tenant, e.id,
       CASE WHEN l.id IS NULL THEN e.status ELSE l.status END AS status,
       CASE WHEN l.id IS NULL THEN e.updated_at ELSE l.at END AS updated_at
FROM enquiries e LEFT JOIN last l ON l.tenant = e.tenant AND l.id = e.id
