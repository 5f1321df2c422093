-- New-enquiry forms: first failing check and the cleaned values shown for accepted ones.
WITH r AS (
    SELECT DISTINCT ON (tenant, seq) * FROM enquiry_requests
    WHERE action = 'add' AND seq IS NOT NULL ORDER BY tenant, seq
), c AS (
    SELECT tenant, seq,
           regexp_replace(name, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS n,
           regexp_replace(mobile_number1, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS m1,
           regexp_replace(mobile_number2, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS m2,
           regexp_replace(course_interested, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ci,
           regexp_replace(scheme, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sc
    FROM r
), d AS (
    SELECT *, CASE WHEN m1 IS NULL OR NOT regexp_full_match(m1, '[0-9]{10}') THEN 'invalid_mobile1'
                   WHEN COALESCE(m2, '') <> '' AND NOT regexp_full_match(m2, '[0-9]{10}') THEN 'invalid_mobile2'
                   WHEN COALESCE(n, '') = '' THEN 'missing_name'
                   WHEN COALESCE(ci, '') = '' THEN 'missing_course' END AS failure
    FROM c
)
SELECT tenant, seq, CASE WHEN failure IS NULL THEN 'accepted' ELSE 'rejected' END AS decision, failure AS reason,
       CASE WHEN failure IS NULL THEN upper(n) END AS name,
       CASE WHEN failure IS NULL THEN m1 END AS mobile_number1,
       CASE WHEN failure IS NULL THEN CASE WHEN COALESCE(m2, '') = '' THEN 'NONE' ELSE m2 END END AS mobile_number2,
       CASE WHEN failure IS NULL THEN upper(ci) END AS course_interested,
       CASE WHEN failure IS NULL THEN CASE WHEN COALESCE(sc, '') = '' THEN 'NONE' ELSE sc END END AS scheme,
       CASE WHEN failure IS NULL THEN 'Pending' END AS status
FROM d
