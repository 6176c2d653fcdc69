WITH staff AS (SELECT old_id, min(id) AS employee_id FROM target_records WHERE model = 'hr.employee' GROUP BY old_id)
SELECT empl_id AS old_emp_id,
       list(struct_pack(name, job_title, organization, contact_number, email, checked, employee_id)
            ORDER BY name, job_title NULLS FIRST, organization NULLS FIRST, contact_number NULLS FIRST,
                     email NULLS FIRST, checked NULLS FIRST) AS referees
FROM employee_references JOIN staff ON old_id = empl_id
WHERE name IS NOT NULL
GROUP BY empl_id
