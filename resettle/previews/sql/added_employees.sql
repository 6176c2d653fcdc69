SELECT id, name, company_id FROM hr_employee WHERE id > 1
