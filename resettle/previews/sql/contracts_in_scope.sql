SELECT id, name, employee_id, company_id FROM hr_contract WHERE company_id = 1
