-- Enquiries left after the delete requests (ids read as integers after stripping).
SELECT e.tenant, e.id, e.name, e.status
FROM enquiries e
WHERE NOT EXISTS (
    SELECT 1 FROM enquiry_requests r
    WHERE r.action = 'delete' AND r.tenant = e.tenant
      AND TRY_CAST(regexp_replace(r.id, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) = e.id)
