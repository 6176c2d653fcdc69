WITH staff AS (SELECT old_id, min(id) AS new_id FROM target_records WHERE model = 'hr.employee' GROUP BY old_id)
SELECT row_number() OVER (ORDER BY empl_id, name, job_title NULLS FIRST, organization NULLS FIRST,
                                   contact_number NULLS FIRST, email NULLS FIRST, checked NULLS FIRST) AS id,
       new_id AS employee_id, name, job_title, organization, contact_number, email, checked
FROM employee_references JOIN staff ON old_id = empl_id
WHERE name IS NOT NULL
