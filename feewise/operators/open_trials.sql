-- Trial openings: screened sign-ups, with a seven-day trial institute for each accepted one.
WITH s AS (
    SELECT DISTINCT ON (seq) seq, submitted_at, email, username FROM signups WHERE seq IS NOT NULL ORDER BY seq
), e AS (
    SELECT *, lower(username) AS lname,
           CASE WHEN email IS NULL OR email = '' THEN 'email_required'
                WHEN NOT regexp_full_match(email, '[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+') THEN 'email_invalid'
           END AS email_error,
           CASE WHEN username IS NULL OR username = '' THEN 'username_required'
                WHEN length(username) < 4 OR length(username) > 20 THEN 'username_length'
                WHEN NOT regexp_matches(username, '^[a-zA-Z]') THEN 'username_first_letter'
                WHEN NOT regexp_full_match(username, '[a-zA-Z0-9_]+') THEN 'username_characters'
                WHEN contains(username, '__') THEN 'username_underscores'
                WHEN lower(username) IN ('admin', 'root', 'administrator', 'test', 'user', 'guest', 'system', 'null', 'undefined')
                    THEN 'username_reserved'
           END AS username_error
    FROM s
), t AS (
    SELECT *, lname IN (SELECT lower(username) FROM accounts UNION SELECT lower(db_user) FROM tenants) AS in_tables
    FROM e
), c AS (
    SELECT lname, MIN(seq) AS claim_seq FROM t
    WHERE NOT in_tables AND email_error IS NULL AND username_error IS NULL AND lname IS NOT NULL
    GROUP BY lname
), r AS (
    SELECT t.seq, t.submitted_at, t.username, COALESCE(t.in_tables, false) OR COALESCE(t.seq > c.claim_seq, false) AS taken,
           list_filter([t.email_error, t.username_error], lambda x: x IS NOT NULL) AS failures
    FROM t LEFT JOIN c ON c.lname = t.lname
)
SELECT seq, decision, CASE WHEN taken THEN ['username_taken'] ELSE failures END AS errors,
       CASE WHEN decision = 'accepted' THEN 'db_' || lower(username) END AS tenant,
       CASE WHEN decision = 'accepted' THEN 'Trial' END AS membership_plan,
       CASE WHEN decision = 'accepted' THEN CAST(0 AS DECIMAL(10,2)) END AS membership_payment,
       CASE WHEN decision = 'accepted' THEN submitted_at + INTERVAL 7 DAY END AS trial_end
FROM (
    SELECT *, CASE WHEN taken OR len(failures) > 0 THEN 'rejected' ELSE 'accepted' END AS decision FROM r
)
