-- Each institute's median course fee and the median over the other institutes' medians.
WITH priced AS (
    SELECT tenant, total_fees,
           upper(regexp_replace(course, '^[\s\x{b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS course
    FROM students WHERE total_fees > 0
), own AS (
    SELECT tenant, course, count(*) AS students, median(CAST(total_fees AS DOUBLE)) AS median_fee
    FROM priced WHERE course <> '' GROUP BY tenant, course
)
SELECT a.tenant, a.course, a.students, a.median_fee, count(b.tenant) AS other_institutes,
       median(b.median_fee) AS market_fee, a.median_fee / median(b.median_fee) AS price_ratio
FROM own a LEFT JOIN own b ON b.course = a.course AND b.tenant <> a.tenant
GROUP BY a.tenant, a.course, a.students, a.median_fee
