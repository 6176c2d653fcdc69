SELECT t.old_id, t.id, d.parent_id, d.manager_id
FROM target_records t LEFT JOIN hr_department d ON d.id = t.old_id
WHERE t.model = 'hr.department'
