SELECT t.id, t.old_id,
       (SELECT min(x.id) FROM target_records x WHERE x.model = 'hr.employee' AND x.old_id = d.manager_id) AS manager_id
FROM target_records t JOIN hr_department d ON d.id = t.old_id
WHERE t.model = 'hr.department' AND ((d.company_id = 1 AND d.id > 2) OR d.company_id IS NULL)
