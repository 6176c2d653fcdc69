SELECT (SELECT coalesce(max(id), 0) FROM target_records WHERE model = 'hr.job')
           + row_number() OVER (ORDER BY j.id) AS id,
       j.id AS old_id, name, 1::BIGINT AS company_id
FROM hr_job j
WHERE j.company_id = 1 OR j.company_id IS NULL
