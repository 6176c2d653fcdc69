WITH loaded AS (SELECT id, old_id, name, active FROM target_records WHERE model = 'hr.job')
FROM loaded
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM loaded) + row_number() OVER (ORDER BY id), id, name, true
FROM hr_job WHERE coalesce(company_id, 1) = 1
