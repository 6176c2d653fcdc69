SELECT t.id, t.old_id,
       if(s.id IS NULL, t.parent_id,
          (SELECT min(x.id) FROM target_records x
           WHERE x.model = 'hr.department' AND x.old_id = s.parent_id)) AS parent_id,
       if(s.id IS NULL, t.manager_id,
          (SELECT min(x.id) FROM target_records x
           WHERE x.model = 'hr.employee' AND x.old_id = s.manager_id)) AS manager_id,
       s.id IS NOT NULL AS relinked
FROM target_records t
LEFT JOIN (FROM hr_department WHERE (company_id = 1 AND id > 2) OR company_id IS NULL) s ON s.id = t.old_id
WHERE t.model = 'hr.department'
