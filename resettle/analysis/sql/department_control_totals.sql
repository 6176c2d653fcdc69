WITH RECURSIVE branch(head, member) AS (
    SELECT id, id FROM hr_department
    UNION
    SELECT head, d.id FROM branch JOIN hr_department d ON d.parent_id = member
),
staff AS (SELECT department_id AS member, count(*) AS n FROM hr_employee WHERE company_id = 1 AND id > 1 GROUP BY ALL),
paid AS (
    SELECT department_id AS member, count(*) AS n, sum(wage) AS wages FROM hr_contract WHERE company_id = 1 GROUP BY ALL
)
SELECT head AS id, count(*) AS n_departments, coalesce(sum(staff.n), 0)::BIGINT AS n_employees,
       coalesce(sum(paid.n), 0)::BIGINT AS n_contracts, coalesce(sum(wages), 0)::DECIMAL(28, 2) AS wage_total
FROM branch LEFT JOIN staff USING (member) LEFT JOIN paid USING (member)
GROUP BY head
