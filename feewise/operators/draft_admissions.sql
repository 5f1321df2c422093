-- Admission drafts for draft requests at 2026-06-30; unknown and 'Joined' enquiries rejected.
WITH r AS (
    SELECT DISTINCT tenant, seq,
           CASE WHEN regexp_full_match(regexp_replace(id, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]{1,18}')
                THEN CAST(regexp_replace(id, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS id
    FROM enquiry_requests WHERE action = 'draft'
), j AS (
    SELECT r.tenant, r.seq, r.id, e.id AS eid, e.status, e.name, e.father_name, e.course_interested,
           e.address, e.pin_code
    FROM r LEFT JOIN enquiries e ON e.tenant = r.tenant AND e.id = r.id
), d AS (
    SELECT *, CASE WHEN eid IS NULL THEN 'unknown_enquiry'
                   WHEN status = 'Joined' THEN 'already_joined' END AS reason
    FROM j
)
SELECT tenant, seq, id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS decision, reason,
       CASE WHEN reason IS NULL THEN 'ENR-' || upper(substr(sha256(tenant || '|' || CAST(id AS VARCHAR)), 1, 16)) END AS enroll_no,
       CASE WHEN reason IS NULL THEN name END AS name,
       CASE WHEN reason IS NULL THEN father_name END AS father_name,
       CASE WHEN reason IS NULL THEN course_interested END AS course,
       CASE WHEN reason IS NULL THEN address END AS address1,
       CASE WHEN reason IS NULL THEN pin_code END AS pincode,
       CASE WHEN reason IS NULL THEN DATE '2026-06-30' END AS date_of_join,
       CAST(NULL AS VARCHAR) AS mobile_number1
FROM d
