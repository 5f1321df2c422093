-- Every student with identity, course, fees, sex, mobiles and scheme as stored.
SELECT tenant, id, enroll_no, name, course, total_fees, balance_fees, sex,
       mobile_number1, mobile_number2, scheme
FROM students
