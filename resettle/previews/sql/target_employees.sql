SELECT id, old_id, name, email AS work_email, phone AS work_phone, active FROM target_records
WHERE model = 'hr.employee'
