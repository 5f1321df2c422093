-- Enquiry edits: unknown ids first, then the new-enquiry form checks.
WITH r AS (
    SELECT DISTINCT ON (tenant, seq) * FROM enquiry_requests
    WHERE action = 'amend' AND seq IS NOT NULL ORDER BY tenant, seq
), c AS (
    SELECT tenant, seq,
           CASE WHEN regexp_full_match(regexp_replace(id, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]{1,18}')
                THEN CAST(regexp_replace(id, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS eid,
           regexp_replace(name, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS n,
           regexp_replace(mobile_number1, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS m1,
           regexp_replace(mobile_number2, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS m2,
           regexp_replace(course_interested, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ci
    FROM r
)
SELECT tenant, seq, eid AS id,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS decision, reason
FROM (
    SELECT c.*, CASE WHEN NOT EXISTS (SELECT 1 FROM enquiries e WHERE e.tenant = c.tenant AND e.id = c.eid)
                     THEN 'unknown_enquiry'
                     WHEN m1 IS NULL OR NOT regexp_full_match(m1, '[0-9]{10}') THEN 'invalid_mobile1'
                     WHEN COALESCE(m2, '') <> '' AND NOT regexp_full_match(m2, '[0-9]{10}') THEN 'invalid_mobile2'
                     WHEN COALESCE(n, '') = '' THEN 'missing_name'
                     WHEN COALESCE(ci, '') = '' THEN 'missing_course' END AS reason
    FROM c
)
