WITH staff AS (SELECT old_id, min(id) AS employee_id FROM target_records WHERE model = 'hr.employee' GROUP BY old_id),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY empl_id ORDER BY name, job_title NULLS FIRST, organization NULLS FIRST,
                                 contact_number NULLS FIRST, email NULLS FIRST, checked NULLS FIRST) AS n
    FROM employee_references JOIN staff ON old_id = empl_id
    WHERE name IS NOT NULL
)
SELECT empl_id AS old_emp_id, (n - 1) // 1000 + 1 AS page,
       list(struct_pack(name, job_title, organization, contact_number, email, checked, employee_id) ORDER BY n)
           AS referees
FROM numbered
GROUP BY ALL
