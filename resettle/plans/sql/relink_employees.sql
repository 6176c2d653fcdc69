WITH loaded AS (FROM target_records WHERE model = 'hr.employee')
SELECT t.id, t.old_id,
       if(s.id IS NULL, t.parent_id, (SELECT min(x.id) FROM loaded x WHERE x.old_id = s.parent_id)) AS parent_id,
       if(s.id IS NULL, t.coach_id, (SELECT min(x.id) FROM loaded x WHERE x.old_id = s.coach_id)) AS coach_id,
       s.id IS NOT NULL AS relinked
FROM loaded t
LEFT JOIN (FROM hr_employee WHERE company_id = 1 AND id > 1) s ON s.id = t.old_id
