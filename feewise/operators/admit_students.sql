-- Admissions: a number held by a student or claimed by an earlier accepted form is taken.
WITH r AS (
    SELECT DISTINCT ON (tenant, seq) * FROM student_requests
    WHERE action = 'admit' AND seq IS NOT NULL ORDER BY tenant, seq
), s AS (
    -- Every field stripped of leading and trailing Unicode white space, once.
    SELECT *,
           regexp_replace(enroll_no, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_enroll_no,
           regexp_replace(course, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_course,
           regexp_replace(sex, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_sex,
           regexp_replace(name, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_name,
           regexp_replace(father_name, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_father_name,
           regexp_replace(mobile_number1, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_mobile_number1,
           regexp_replace(mobile_number2, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_mobile_number2,
           regexp_replace(address1, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_address1,
           regexp_replace(address2, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_address2,
           regexp_replace(city, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_city,
           regexp_replace(pincode, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_pincode,
           regexp_replace(qualification, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_qualification,
           regexp_replace(date_of_join, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_date_of_join,
           regexp_replace(date_of_birth, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_date_of_birth,
           regexp_replace(scheme, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_scheme,
           regexp_replace(concession, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_concession,
           regexp_replace(net_fees, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_net_fees,
           regexp_replace(total_fees, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_total_fees,
           regexp_replace(bill_number, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s_bill_number
    FROM r
), c AS (
    SELECT tenant, seq, submitted_at,
           CASE WHEN COALESCE(s_total_fees, '') = '' THEN CAST(0 AS DECIMAL(10,2))
                WHEN regexp_full_match(s_total_fees, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(round(CAST(s_total_fees AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS total,
           CASE WHEN COALESCE(s_net_fees, '') = '' THEN CAST(0 AS DECIMAL(10,2))
                WHEN regexp_full_match(s_net_fees, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(round(CAST(s_net_fees AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS net,
           upper(name) AS name_v, upper(course) AS course_v,
           CASE WHEN COALESCE(s_sex, '') = '' THEN NULL ELSE sex END AS sex_v,
           s_mobile_number1 AS m1,
           CASE WHEN COALESCE(s_mobile_number2, '') = '' THEN NULL ELSE s_mobile_number2 END AS m2,
           CASE WHEN COALESCE(s_enroll_no, '') = '' THEN NULL ELSE upper(s_enroll_no) END AS given_enroll,
           COALESCE(s_name, '') = '' AS name_blank, COALESCE(s_course, '') = '' AS course_blank,
           (COALESCE(s_date_of_join, '') = '' OR (regexp_full_match(s_date_of_join, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(s_date_of_join AS DATE) IS NOT NULL)) AND (COALESCE(s_date_of_birth, '') = '' OR (regexp_full_match(s_date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(s_date_of_birth AS DATE) IS NOT NULL)) AS dates_ok,
           (COALESCE(s_course <> '' AND length(course) > 100, false)
             OR COALESCE(s_name <> '' AND length(name) > 100, false)
             OR COALESCE(s_father_name <> '' AND length(father_name) > 100, false)
             OR COALESCE(s_address1 <> '' AND length(address1) > 255, false)
             OR COALESCE(s_address2 <> '' AND length(address2) > 255, false)
             OR COALESCE(s_city <> '' AND length(city) > 100, false)
             OR COALESCE(s_pincode <> '' AND length(pincode) > 20, false)
             OR COALESCE(s_qualification <> '' AND length(qualification) > 100, false)
             OR COALESCE(s_scheme <> '' AND length(scheme) > 100, false)
             OR COALESCE(s_concession <> '' AND length(concession) > 100, false)
             OR COALESCE(s_sex <> '' AND length(sex) > 10, false)
             OR COALESCE(length(s_mobile_number1) > 20, false)
             OR COALESCE(s_mobile_number2 <> '' AND length(s_mobile_number2) > 20, false)
             OR COALESCE(s_enroll_no <> '' AND length(s_enroll_no) > 50, false)
             OR COALESCE(s_bill_number <> '' AND length(s_bill_number) > 50, false)) AS too_long
    FROM s
), f AS (
    SELECT *,
           COALESCE(given_enroll, 'ENR-' || strftime(submitted_at, '%Y%m%d%H%M%S') || '-' || CAST(seq AS VARCHAR)) AS enroll,
           CASE WHEN total IS NULL OR net IS NULL THEN 'invalid_amount'
                WHEN net > total THEN 'net_exceeds_total'
                WHEN m1 IS NULL OR NOT regexp_full_match(m1, '[0-9]{10}') THEN 'invalid_mobile1'
                WHEN m2 IS NOT NULL AND NOT regexp_full_match(m2, '[0-9]{10}') THEN 'invalid_mobile2'
                WHEN net < 0 OR total < 0 OR name_blank OR course_blank OR NOT dates_ok OR too_long THEN 'invalid_field'
           END AS failure
    FROM c
), held AS (
    SELECT DISTINCT tenant, upper(enroll_no) AS enroll FROM students
), claims AS (
    SELECT f.tenant, f.enroll, MIN(f.seq) AS claim_seq FROM f
    WHERE f.failure IS NULL AND NOT EXISTS (SELECT 1 FROM held h WHERE h.tenant = f.tenant AND h.enroll = f.enroll)
    GROUP BY 1, 2
), d AS (
    SELECT f.*, CASE WHEN EXISTS (SELECT 1 FROM held h WHERE h.tenant = f.tenant AND h.enroll = f.enroll)
                       OR f.seq > cl.claim_seq THEN 'enroll_no_taken' ELSE f.failure END AS reason
    FROM f LEFT JOIN claims cl ON cl.tenant = f.tenant AND cl.enroll = f.enroll
)
SELECT tenant, seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS decision, reason,
       CASE WHEN reason IS NULL THEN total END AS total_fees,
       CASE WHEN reason IS NULL THEN net END AS net_fees,
       CASE WHEN reason IS NULL THEN CAST(total - net AS DECIMAL(10,2)) END AS balance_fees
FROM d
