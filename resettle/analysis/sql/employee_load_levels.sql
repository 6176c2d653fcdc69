WITH RECURSIVE staff AS (SELECT id, parent_id FROM hr_employee WHERE company_id = 1 AND id > 1),
tree AS (
    SELECT e.id, 0 AS load_level FROM staff e ANTI JOIN staff p ON p.id = e.parent_id
    UNION ALL
    SELECT e.id, load_level + 1 FROM staff e JOIN tree ON tree.id = e.parent_id
)
SELECT id AS old_id, load_level, row_number() OVER (ORDER BY load_level NULLS LAST, id) AS position
FROM staff LEFT JOIN tree USING (id)
