WITH removed AS (
    SELECT model, id FROM target_records WHERE old_id IS NOT NULL AND create_date >= TIMESTAMP '2024-03-18 00:00:00'
)
SELECT r.model, r.id, r.old_id, if(p.id IS NULL, r.parent_id, NULL) AS parent_id,
       if(c.id IS NULL, r.coach_id, NULL) AS coach_id, if(m.id IS NULL, r.manager_id, NULL) AS manager_id,
       list_count([p.id, c.id, m.id])::INT AS n_cleared
FROM target_records r
ANTI JOIN removed x ON x.model = r.model AND x.id = r.id
LEFT JOIN removed p ON p.model = r.model AND p.id = r.parent_id
LEFT JOIN removed c ON c.model = 'hr.employee' AND c.id = r.coach_id
LEFT JOIN removed m ON m.model = 'hr.employee' AND m.id = r.manager_id
