WITH attached AS (FROM ir_attachment WHERE res_model = 'employee.document' AND res_field = 'name'),
judged(source_table, source_id, reason) AS (
    SELECT 'hr_job', id, CASE WHEN company_id <> 1 THEN 'other_company' END FROM hr_job
    UNION ALL
    SELECT 'hr_department', id,
           CASE WHEN company_id <> 1 THEN 'other_company' WHEN company_id = 1 AND id <= 2 THEN 'built_in' END
    FROM hr_department
    UNION ALL
    SELECT 'hr_employee', id,
           CASE WHEN company_id <> 1 THEN 'other_company'
                WHEN company_id IS NULL THEN 'no_company'
                WHEN id <= 1 THEN 'built_in' END
    FROM hr_employee
    UNION ALL
    SELECT 'hr_contract', c.id,
           CASE WHEN c.company_id <> 1 THEN 'other_company'
                WHEN c.company_id IS NULL THEN 'no_company'
                WHEN e.id IS NULL THEN 'employee_unknown'
                WHEN (e.company_id = 1 AND e.id > 1) IS NOT TRUE THEN 'employee_not_loaded' END
    FROM hr_contract c LEFT JOIN hr_employee e ON e.id = c.employee_id
    UNION ALL
    SELECT 'employee_document', d.id,
           CASE WHEN e.id IS NULL THEN 'employee_unknown'
                WHEN (e.company_id = 1 AND e.id > 1) IS NOT TRUE THEN 'employee_not_loaded'
                WHEN NOT EXISTS (FROM attached WHERE res_id = d.id) THEN 'no_attachment'
                WHEN NOT EXISTS (FROM attached JOIN filestore USING (store_fname) WHERE res_id = d.id)
                    THEN 'file_missing' END
    FROM employee_document d LEFT JOIN hr_employee e ON e.id = d.emp_id
)
FROM judged WHERE reason IS NOT NULL
