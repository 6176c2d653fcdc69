SELECT id AS old_id, place_of_birth FROM hr_employee
