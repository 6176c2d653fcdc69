SELECT d.id, min(t.id) AS employee_id, file_name
FROM employee_document d JOIN target_records t ON t.model = 'hr.employee' AND t.old_id = d.emp_id
GROUP BY d.id, file_name
