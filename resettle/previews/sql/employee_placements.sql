WITH keys AS (
    SELECT model, old_id, min(id) AS new_id FROM target_records WHERE model <> 'hr.job' OR active GROUP BY ALL
)
SELECT e.id AS old_id, coalesce(d.new_id, e.department_id) AS department_id, coalesce(j.new_id, e.job_id) AS job_id,
       (list_count([e.department_id, e.job_id]) - list_count([d.new_id, j.new_id]))::INT AS n_unmapped
FROM hr_employee e
LEFT JOIN keys d ON d.model = 'hr.department' AND d.old_id = e.department_id
LEFT JOIN keys j ON j.model = 'hr.job' AND j.old_id = e.job_id
WHERE e.company_id = 1 AND e.id > 1
