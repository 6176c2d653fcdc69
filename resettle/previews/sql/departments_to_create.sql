SELECT id AS old_id, name, d.parent_id AS source_parent_id, NULL::BIGINT AS parent_id, NULL::BIGINT AS manager_id
FROM hr_department d
WHERE (company_id = 1 AND id > 2) OR company_id IS NULL
