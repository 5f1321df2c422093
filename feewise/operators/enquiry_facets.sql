-- Distinct interested courses and schemes, upper-cased, NULL kept.
SELECT DISTINCT tenant, 'course' AS facet, upper(course_interested) AS value FROM enquiries
UNION
SELECT DISTINCT tenant, 'scheme', upper(scheme) FROM enquiries
