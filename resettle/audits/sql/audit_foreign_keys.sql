WITH named(kind, id, in_scope, active) AS (
    SELECT 'job', id, company_id = 1 OR company_id IS NULL, true FROM hr_job
    UNION ALL SELECT 'department', id, (company_id = 1 AND id > 2) OR company_id IS NULL, active FROM hr_department
    UNION ALL SELECT 'employee', id, company_id = 1 AND id > 1, active FROM hr_employee
),
links(link, kind, ids) AS (
    SELECT 'hr_department.parent_id', 'department', list(parent_id) FROM hr_department
    UNION ALL SELECT 'hr_department.manager_id', 'employee', list(manager_id) FROM hr_department
    UNION ALL SELECT 'hr_employee.department_id', 'department', list(department_id) FROM hr_employee
    UNION ALL SELECT 'hr_employee.job_id', 'job', list(job_id) FROM hr_employee
    UNION ALL SELECT 'hr_employee.parent_id', 'employee', list(parent_id) FROM hr_employee
    UNION ALL SELECT 'hr_employee.coach_id', 'employee', list(coach_id) FROM hr_employee
    UNION ALL SELECT 'hr_contract.employee_id', 'employee', list(employee_id) FROM hr_contract
    UNION ALL SELECT 'hr_contract.department_id', 'department', list(department_id) FROM hr_contract
    UNION ALL SELECT 'hr_contract.job_id', 'job', list(job_id) FROM hr_contract
    UNION ALL SELECT 'emergency_contacts.contacts', 'employee', list(contacts) FROM emergency_contacts
    UNION ALL SELECT 'employee_references.empl_id', 'employee', list(empl_id) FROM employee_references
    UNION ALL SELECT 'employee_document.emp_id', 'employee', list(emp_id) FROM employee_document
),
judged AS (
    SELECT link, CASE WHEN used.id IS NULL THEN 'null'
                      WHEN named.id IS NULL THEN 'dangling'
                      WHEN in_scope IS NOT TRUE THEN 'out_of_scope'
                      WHEN active IS NOT TRUE THEN 'archived'
                      ELSE 'ok' END AS state
    FROM (SELECT link, kind, unnest(ids) AS id FROM links) used
    LEFT JOIN named ON named.kind = used.kind AND named.id = used.id
)
SELECT link, count(state) AS n_rows, count(*) FILTER (state = 'null') AS n_null,
       count(*) FILTER (state = 'dangling') AS n_dangling, count(*) FILTER (state = 'out_of_scope') AS n_out_of_scope,
       count(*) FILTER (state = 'archived') AS n_archived, count(*) FILTER (state = 'ok') AS n_ok
FROM (SELECT link FROM links) LEFT JOIN judged USING (link)
GROUP BY link
