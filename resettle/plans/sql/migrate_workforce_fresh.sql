WITH jobs AS (
    SELECT id, row_number() OVER (ORDER BY id) AS new_id FROM hr_job WHERE company_id = 1 OR company_id IS NULL
),
units AS (
    SELECT *, 2 + row_number() OVER (ORDER BY parent_id NULLS FIRST, id) AS new_id
    FROM hr_department WHERE (company_id = 1 AND id > 2) OR company_id IS NULL
),
staff AS (
    SELECT *, 1 + row_number() OVER (ORDER BY parent_id NULLS FIRST, id) AS new_id
    FROM hr_employee WHERE company_id = 1 AND id > 1
)
SELECT 'hr.department' AS model, d.id AS old_id, d.new_id AS id, p.new_id AS parent_id, m.new_id AS manager_id,
       NULL::BIGINT AS coach_id, NULL::BIGINT AS department_id, NULL::BIGINT AS job_id
FROM units d LEFT JOIN units p ON p.id = d.parent_id LEFT JOIN staff m ON m.id = d.manager_id
UNION ALL
SELECT 'hr.employee', e.id, e.new_id, p.new_id, NULL, c.new_id, coalesce(d.new_id, e.department_id),
       coalesce(j.new_id, e.job_id)
FROM staff e
LEFT JOIN staff p ON p.id = e.parent_id
LEFT JOIN staff c ON c.id = e.coach_id
LEFT JOIN units d ON d.id = e.department_id
LEFT JOIN jobs j ON j.id = e.job_id
