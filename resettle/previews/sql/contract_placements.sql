WITH keys AS (
    SELECT model, old_id, min(id) AS new_id FROM target_records WHERE model <> 'hr.job' OR active GROUP BY ALL
)
SELECT c.id AS old_id, d.new_id AS department_id, j.new_id AS job_id,
       (list_count([c.department_id, c.job_id]) - list_count([d.new_id, j.new_id]))::INT AS n_unmapped
FROM hr_contract c
LEFT JOIN keys d ON d.model = 'hr.department' AND d.old_id = c.department_id
LEFT JOIN keys j ON j.model = 'hr.job' AND j.old_id = c.job_id
WHERE c.company_id = 1
