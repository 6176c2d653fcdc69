SELECT id AS old_id, parent_id AS source_parent_id, row_number() OVER (ORDER BY parent_id NULLS FIRST, id) AS position
FROM hr_department
WHERE (company_id = 1 AND id > 2) OR company_id IS NULL
