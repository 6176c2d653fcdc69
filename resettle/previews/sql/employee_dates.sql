SELECT id AS old_id, join_date::VARCHAR AS join_date, passport_expiry_date::VARCHAR AS passport_expiry_date,
       birthday::VARCHAR AS birthday
FROM hr_employee
