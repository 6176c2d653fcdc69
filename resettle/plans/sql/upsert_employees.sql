WITH loaded AS (FROM target_records WHERE model = 'hr.employee'),
staff AS (FROM hr_employee WHERE company_id = 1 AND id > 1)
SELECT id, old_id, name, email, phone, active, 'unchanged' AS action FROM loaded WHERE old_id IS NULL
UNION ALL
SELECT t.id, t.old_id, s.name, s.work_email, s.work_phone, s.active,
       if(t.name IS DISTINCT FROM s.name OR t.email IS DISTINCT FROM s.work_email
          OR t.phone IS DISTINCT FROM s.work_phone OR t.active IS DISTINCT FROM s.active, 'updated', 'unchanged')
FROM loaded t JOIN staff s ON s.id = t.old_id
UNION ALL
SELECT id, old_id, name, email, phone, false, 'archived'
FROM loaded t ANTI JOIN staff s ON s.id = t.old_id WHERE old_id IS NOT NULL
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM loaded)
           + row_number() OVER (ORDER BY s.id), s.id, name, work_email, work_phone,
       active, 'inserted'
FROM staff s ANTI JOIN loaded t ON s.id = t.old_id
