WITH staff AS (SELECT old_id, min(id) AS new_id FROM target_records WHERE model = 'hr.employee' GROUP BY old_id)
SELECT row_number() OVER (ORDER BY d.emp_id, a.id) AS id, a.id AS attachment_id, new_id AS employee_id,
       d.file_name AS name, base64(content) AS document
FROM ir_attachment a
JOIN employee_document d ON d.id = a.res_id
JOIN hr_employee e ON e.id = d.emp_id
JOIN staff ON old_id = e.id
JOIN filestore USING (store_fname)
WHERE res_model = 'employee.document' AND res_field = 'name' AND e.company_id = 1
