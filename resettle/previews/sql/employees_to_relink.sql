SELECT id, old_id
FROM target_records
WHERE model = 'hr.employee' AND old_id IN (SELECT id FROM hr_employee WHERE company_id = 1 AND id > 1)
