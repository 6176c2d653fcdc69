SELECT contacts AS old_emp_id, c.name, relationship, number,
       CASE WHEN e.id IS NULL THEN 'waiting'
            WHEN e.company_id = 1 AND e.id > 1 THEN 'released'
            ELSE 'out_of_scope' END AS status
FROM emergency_contacts c LEFT JOIN hr_employee e ON e.id = contacts
WHERE c.name IS NOT NULL AND contacts IS NOT NULL
