SELECT id, old_id, name FROM target_records WHERE model = 'hr.job' AND active
