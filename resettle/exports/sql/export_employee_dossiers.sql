SELECT e.id AS old_id, e.name, d.name AS department_name, j.name AS job_name, m.name AS manager_name,
       coalesce((SELECT list(struct_pack(c.id, c.date_start, c.date_end, c.wage) ORDER BY c.id)
                 FROM hr_contract c WHERE c.employee_id = e.id AND c.company_id = 1), []) AS contracts,
       coalesce((SELECT list(struct_pack(p.id, p.file_name) ORDER BY p.id)
                 FROM employee_document p WHERE p.emp_id = e.id), []) AS documents,
       (SELECT count(c.name) FROM emergency_contacts c WHERE c.contacts = e.id) AS n_contacts,
       (SELECT count(r.name) FROM employee_references r WHERE r.empl_id = e.id) AS n_references
FROM hr_employee e
LEFT JOIN hr_department d ON d.id = e.department_id
LEFT JOIN hr_job j ON j.id = e.job_id
LEFT JOIN hr_employee m ON m.id = e.parent_id
WHERE e.company_id = 1 AND e.id > 1
