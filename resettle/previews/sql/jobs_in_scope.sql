SELECT * FROM hr_job WHERE coalesce(company_id, 1) = 1
