WITH keys AS (
    SELECT model, old_id, min(id) AS new_id FROM target_records WHERE model <> 'hr.job' OR active GROUP BY ALL
)
SELECT c.id AS old_id, e.new_id AS employee_id, d.new_id AS department_id, j.new_id AS job_id,
       date_start::VARCHAR AS date_start, try_cast(round(c.wage) AS INT) AS wage,
       CASE WHEN e.new_id IS NULL THEN 'no_employee'
            WHEN round(c.wage) NOT BETWEEN -2147483648 AND 2147483647 THEN 'wage_unfit'
            ELSE 'loaded' END AS outcome
FROM hr_contract c
LEFT JOIN keys e ON e.model = 'hr.employee' AND e.old_id = c.employee_id
LEFT JOIN keys d ON d.model = 'hr.department' AND d.old_id = c.department_id
LEFT JOIN keys j ON j.model = 'hr.job' AND j.old_id = c.job_id
WHERE c.company_id = 1
