WITH jobs AS (
    SELECT id, row_number() OVER (ORDER BY id) AS new_id FROM hr_job WHERE company_id = 1 OR company_id IS NULL
),
units AS (
    SELECT id, 2 + row_number() OVER (ORDER BY parent_id NULLS FIRST, id) AS new_id
    FROM hr_department WHERE (company_id = 1 AND id > 2) OR company_id IS NULL
),
staff AS (
    SELECT id, 1 + row_number() OVER (ORDER BY parent_id NULLS FIRST, id) AS new_id
    FROM hr_employee WHERE company_id = 1 AND id > 1
),
files AS (
    SELECT res_id, count(*) AS n, sum(octet_length(content))::BIGINT AS total
    FROM ir_attachment JOIN filestore USING (store_fname)
    WHERE res_model = 'hr.contract'
    GROUP BY res_id
)
SELECT c.id AS old_id, row_number() OVER (ORDER BY c.id) AS id, e.new_id AS employee_id, d.new_id AS department_id,
       j.new_id AS job_id, coalesce(n, 0) AS n_files, coalesce(total, 0) AS n_bytes
FROM hr_contract c
JOIN staff e ON e.id = c.employee_id
LEFT JOIN units d ON d.id = c.department_id
LEFT JOIN jobs j ON j.id = c.job_id
LEFT JOIN files ON res_id = c.id
WHERE c.company_id = 1
