SELECT id AS old_id, name, 1::BIGINT AS company_id, true AS active FROM hr_job j WHERE coalesce(j.company_id, 1) = 1
