WITH units AS (
    SELECT c.id AS company_id, d.id,
           2 + row_number() OVER (PARTITION BY c.id ORDER BY d.parent_id NULLS FIRST, d.id) AS new_id
    FROM res_company c JOIN hr_department d ON (d.company_id = c.id AND d.id > 2) OR d.company_id IS NULL
),
staff AS (
    SELECT *, 1 + row_number() OVER (PARTITION BY company_id ORDER BY parent_id NULLS FIRST, id) AS new_id
    FROM hr_employee WHERE id > 1 AND company_id IN (SELECT id FROM res_company)
)
SELECT e.company_id, e.id AS old_id, e.new_id AS id, coalesce(d.new_id, e.department_id) AS department_id,
       p.new_id AS parent_id, c.new_id AS coach_id
FROM staff e
LEFT JOIN units d ON d.company_id = e.company_id AND d.id = e.department_id
LEFT JOIN staff p ON p.company_id = e.company_id AND p.id = e.parent_id
LEFT JOIN staff c ON c.company_id = e.company_id AND c.id = e.coach_id
