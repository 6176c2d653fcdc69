WITH RECURSIVE tree AS (
    SELECT d.id, d.id AS root_id, 0 AS depth, coalesce(d.name, '') AS full_name
    FROM hr_department d ANTI JOIN hr_department p ON p.id = d.parent_id
    UNION ALL
    SELECT d.id, root_id, depth + 1, full_name || ' / ' || coalesce(d.name, '')
    FROM hr_department d JOIN tree ON tree.id = d.parent_id
)
SELECT id, root_id, depth, full_name FROM hr_department LEFT JOIN tree USING (id)
