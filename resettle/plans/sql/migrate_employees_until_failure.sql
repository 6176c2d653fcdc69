WITH queue AS (
    SELECT id AS old_id, row_number() OVER (ORDER BY parent_id NULLS FIRST, id) AS position,
           coalesce(replace(name, ' ', ''), '') = '' AS refused
    FROM hr_employee WHERE company_id = 1 AND id > 1
),
judged AS (
    SELECT old_id, position,
           CASE sign(position - (SELECT min(position) FROM queue WHERE refused))
               WHEN 0 THEN 'failed' WHEN 1 THEN 'not_tried' ELSE 'loaded' END AS status
    FROM queue
)
SELECT *, if(status = 'loaded', position + 1, NULL) AS id FROM judged
