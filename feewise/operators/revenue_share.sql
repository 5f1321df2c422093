-- Each course label's share of everything billed, one decimal, ties to even.
WITH b AS (
    SELECT tenant, CASE WHEN course IS NULL OR course = '' THEN 'Unknown' ELSE upper(course) END AS course, COUNT(*) AS total_students,
           CAST(COALESCE(SUM(total_fees), 0) AS DECIMAL(20,2)) AS billed
    FROM students GROUP BY 1, 2
)
SELECT tenant, course, total_students, billed,
       CAST(CASE WHEN SUM(billed) OVER (PARTITION BY tenant) > 0
                 THEN round_even(100 * billed / SUM(billed) OVER (PARTITION BY tenant), 1)
                 ELSE 0 END AS DECIMAL(4,1)) AS share_pct
FROM b
