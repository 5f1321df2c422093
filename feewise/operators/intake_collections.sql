-- Share of an intake's fees collected by each month after joining.
WITH s AS (
    SELECT tenant, upper(enroll_no) AS k, date_trunc('month', date_of_join) AS intake, COALESCE(total_fees, 0) AS total
    FROM students WHERE date_of_join IS NOT NULL
), p AS (
    SELECT s.tenant, s.intake, greatest(date_diff('month', s.intake, date_trunc('month', p.payment_date)), 0) AS month_no, p.fee_amount
    FROM s JOIN payments p ON p.tenant = s.tenant AND upper(p.enroll_no) = s.k
), g AS (
    SELECT DISTINCT tenant, intake, month_no FROM p
), v AS (
    SELECT g.*, (SELECT SUM(total) FROM s WHERE s.tenant = g.tenant AND s.intake = g.intake) AS billed,
           (SELECT SUM(fee_amount) FROM p WHERE p.tenant = g.tenant AND p.intake = g.intake AND p.month_no = g.month_no) AS collected,
           (SELECT SUM(fee_amount) FROM p WHERE p.tenant = g.tenant AND p.intake = g.intake AND p.month_no <= g.month_no) AS to_date
    FROM g
)
SELECT tenant, strftime(intake, '%Y-%m') AS intake, CAST(month_no AS INT) AS month_no, CAST(billed AS DECIMAL(20,2)) AS billed,
       CAST(collected AS DECIMAL(20,2)) AS collected, CAST(to_date AS DECIMAL(20,2)) AS collected_to_date,
       CASE WHEN billed <> 0 THEN CAST(to_date AS DOUBLE) / CAST(billed AS DOUBLE) END AS share_collected
FROM v
