SELECT a.id AS attachment_id, emp_id, file_name AS name, store_fname
FROM ir_attachment a JOIN employee_document d ON d.id = a.res_id
WHERE res_model = 'employee.document' AND res_field = 'name'
  AND emp_id IN (SELECT id FROM hr_employee WHERE company_id = 1)
