SELECT id AS old_id, hr_bank_account AS bank_account, blood_group_type AS blood_group FROM hr_employee
