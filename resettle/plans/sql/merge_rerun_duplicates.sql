WITH marked AS (
    SELECT *, if(old_id IS NULL, id, min(id) OVER (PARTITION BY model, old_id)) AS survivor FROM target_records
),
merged AS (
    SELECT model, survivor, old_id, count(*) - 1 AS n_removed,
           first(parent_id ORDER BY id) FILTER (parent_id IS NOT NULL) AS parent,
           first(coach_id ORDER BY id) FILTER (coach_id IS NOT NULL) AS coach,
           first(manager_id ORDER BY id) FILTER (manager_id IS NOT NULL) AS manager
    FROM marked
    GROUP BY model, survivor, old_id
)
SELECT r.model, r.survivor AS id, r.old_id, n_removed, coalesce(p.survivor, parent) AS parent_id,
       coalesce(c.survivor, coach) AS coach_id, coalesce(m.survivor, manager) AS manager_id
FROM merged r
LEFT JOIN marked p ON p.model = r.model AND p.id = parent
LEFT JOIN marked c ON c.model = 'hr.employee' AND c.id = coach
LEFT JOIN marked m ON m.model = 'hr.employee' AND m.id = manager
