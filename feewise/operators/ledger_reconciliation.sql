-- Students whose stored totals disagree with the ledger, and ledger keys without a student.
WITH l AS (
    SELECT tenant, upper(enroll_no) AS skey, CAST(SUM(fee_amount) AS DECIMAL(20,2)) AS lt
    FROM payments GROUP BY 1, 2
), s AS (
    SELECT s.tenant, s.enroll_no, s.id, s.fees, s.balance_fees, s.total_fees,
           CAST(COALESCE(l.lt, 0) AS DECIMAL(20,2)) AS ledger_total
    FROM students s LEFT JOIN l ON l.tenant = s.tenant AND l.skey = upper(s.enroll_no)
), checked AS (
    SELECT tenant, enroll_no, id,
           CASE WHEN COALESCE(fees, 0) <> ledger_total THEN 'fees_mismatch'
                WHEN COALESCE(balance_fees, 0) <> COALESCE(total_fees, 0) - COALESCE(fees, 0) THEN 'balance_mismatch'
                WHEN balance_fees < 0 THEN 'negative_balance' END AS issue,
           fees, ledger_total, balance_fees
    FROM s
)
SELECT * FROM checked WHERE issue IS NOT NULL
UNION ALL
SELECT l.tenant, l.skey, CAST(NULL AS BIGINT), 'orphan_payments', CAST(NULL AS DECIMAL(10,2)), l.lt,
       CAST(NULL AS DECIMAL(10,2))
FROM l WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.tenant = l.tenant AND upper(s.enroll_no) = l.skey)
