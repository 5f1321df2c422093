-- Enquiries created in 2025 per institute and interested course, how many joined, and the share.
WITH e AS (
    SELECT tenant, upper(regexp_replace(course_interested, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS c,
           upper(regexp_replace(status, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'JOINED' AS joined
    FROM enquiries
    WHERE CAST(created_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT tenant, CASE WHEN c IS NULL OR c = '' OR c = 'NONE' THEN 'Unknown' ELSE c END AS course,
       COUNT(*) AS enquiries, COUNT(*) FILTER (WHERE joined) AS joined,
       COUNT(*) FILTER (WHERE joined) / COUNT(*) AS conversion_rate
FROM e GROUP BY 1, 2
