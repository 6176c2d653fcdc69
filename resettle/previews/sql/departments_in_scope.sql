SELECT * FROM hr_department WHERE (company_id = 1 AND id > 2) OR company_id IS NULL
