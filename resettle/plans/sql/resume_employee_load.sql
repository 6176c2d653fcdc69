WITH loaded AS (FROM target_records WHERE model = 'hr.employee')
SELECT (SELECT coalesce(max(id), 0) FROM loaded) + row_number() OVER (ORDER BY e.parent_id NULLS FIRST, e.id) AS id,
       e.id AS old_id, name,
       coalesce((SELECT min(t.id) FROM target_records t WHERE t.model = 'hr.department' AND t.old_id = e.department_id),
                e.department_id) AS department_id,
       coalesce((SELECT min(t.id) FROM target_records t WHERE t.model = 'hr.job' AND t.active AND t.old_id = e.job_id),
                e.job_id) AS job_id
FROM hr_employee e ANTI JOIN loaded ON loaded.old_id = e.id
WHERE e.company_id = 1 AND e.id > 1 AND replace(e.name, ' ', '') <> ''
