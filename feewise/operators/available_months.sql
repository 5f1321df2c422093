-- Months with a payment or an enrolment, newest first, NULL month last.
WITH m AS (
    SELECT tenant, strftime(payment_date, '%Y-%m') AS month FROM payments
    UNION
    SELECT tenant, strftime(date_of_join, '%Y-%m') FROM students
)
SELECT tenant, month,
       CAST(row_number() OVER (PARTITION BY tenant ORDER BY month DESC NULLS LAST) AS INTEGER) AS position
FROM m
