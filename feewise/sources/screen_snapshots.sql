-- Rows of five tables that the platform's table definitions would refuse, with the first broken rule.
WITH judged AS (
    SELECT 'students' AS source_table, tenant, id, upper(enroll_no) AS k, list_filter([
           CASE WHEN length("address1") > 255 THEN 'address1' END,
           CASE WHEN length("address2") > 255 THEN 'address2' END,
           CASE WHEN length("city") > 100 THEN 'city' END,
           CASE WHEN length("concession") > 100 THEN 'concession' END,
           CASE WHEN length("course") > 100 THEN 'course' END,
           CASE WHEN length("enroll_no") > 50 THEN 'enroll_no' END,
           CASE WHEN length("father_name") > 100 THEN 'father_name' END,
           CASE WHEN length("mobile_number1") > 20 THEN 'mobile_number1' END,
           CASE WHEN length("mobile_number2") > 20 THEN 'mobile_number2' END,
           CASE WHEN length("name") > 100 THEN 'name' END,
           CASE WHEN length("pincode") > 20 THEN 'pincode' END,
           CASE WHEN length("qualification") > 100 THEN 'qualification' END,
           CASE WHEN length("scheme") > 100 THEN 'scheme' END,
           CASE WHEN length("sex") > 10 THEN 'sex' END], lambda c: c IS NOT NULL) AS too_long
    FROM students
    UNION ALL
    SELECT 'settings' AS source_table, tenant, id, upper("user") AS k, list_filter([
           CASE WHEN length("email") > 100 THEN 'email' END,
           CASE WHEN length("logo_path") > 255 THEN 'logo_path' END,
           CASE WHEN length("membership_plan") > 50 THEN 'membership_plan' END,
           CASE WHEN length("payment_status") > 20 THEN 'payment_status' END,
           CASE WHEN length("phone") > 20 THEN 'phone' END,
           CASE WHEN length("user") > 50 THEN 'user' END], lambda c: c IS NOT NULL) AS too_long
    FROM settings
    UNION ALL
    SELECT 'enquiries' AS source_table, tenant, id, NULL AS k, list_filter([
           CASE WHEN length("address") > 255 THEN 'address' END,
           CASE WHEN length("course_interested") > 100 THEN 'course_interested' END,
           CASE WHEN length("employment_status") > 100 THEN 'employment_status' END,
           CASE WHEN length("father_name") > 100 THEN 'father_name' END,
           CASE WHEN length("joining_plan") > 100 THEN 'joining_plan' END,
           CASE WHEN length("mobile_number1") > 20 THEN 'mobile_number1' END,
           CASE WHEN length("mobile_number2") > 20 THEN 'mobile_number2' END,
           CASE WHEN length("name") > 100 THEN 'name' END,
           CASE WHEN length("pin_code") > 20 THEN 'pin_code' END,
           CASE WHEN length("qualification") > 100 THEN 'qualification' END,
           CASE WHEN length("scheme") > 100 THEN 'scheme' END,
           CASE WHEN length("sex") > 10 THEN 'sex' END,
           CASE WHEN length("sno") > 50 THEN 'sno' END,
           CASE WHEN length("status") > 20 THEN 'status' END], lambda c: c IS NOT NULL) AS too_long
    FROM enquiries
    UNION ALL
    SELECT 'invoices' AS source_table, tenant, id, NULL AS k, list_filter([
           CASE WHEN length("invoice_number") > 50 THEN 'invoice_number' END,
           CASE WHEN length("order_id") > 100 THEN 'order_id' END,
           CASE WHEN length("payment_id") > 100 THEN 'payment_id' END,
           CASE WHEN length("plan_type") > 20 THEN 'plan_type' END,
           CASE WHEN length("status") > 20 THEN 'status' END,
           CASE WHEN length("user") > 50 THEN 'user' END], lambda c: c IS NOT NULL) AS too_long
    FROM invoices
    UNION ALL
    SELECT 'payments' AS source_table, tenant, id, upper(enroll_no) AS k, list_filter([
           CASE WHEN length("bill_number") > 50 THEN 'bill_number' END,
           CASE WHEN length("enroll_no") > 50 THEN 'enroll_no' END], lambda c: c IS NOT NULL) AS too_long
    FROM payments
), issues AS (
    SELECT j.*, CASE
        WHEN len(too_long) > 0 THEN 'too_long'
        WHEN source_table IN ('students', 'settings') AND EXISTS (
            SELECT 1 FROM judged o WHERE o.source_table = j.source_table AND o.tenant = j.tenant AND o.k = j.k
              AND o.id < j.id AND len(o.too_long) = 0) THEN 'duplicate'
        WHEN source_table = 'payments' AND k IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM judged s WHERE s.source_table = 'students' AND s.tenant = j.tenant AND s.k = j.k
              AND len(s.too_long) = 0) THEN 'no_student' END AS issue
    FROM judged j
)
SELECT source_table, tenant, id, issue,
       CASE WHEN issue = 'too_long' THEN too_long WHEN source_table = 'settings' THEN ['user'] ELSE ['enroll_no'] END AS fields
FROM issues WHERE issue IS NOT NULL
