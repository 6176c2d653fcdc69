SELECT (SELECT coalesce(max(id), 0) FROM target_records WHERE model = 'hr.department')
           + row_number() OVER (ORDER BY d.parent_id NULLS FIRST, d.id) AS id,
       d.id AS old_id, name, active, 1::BIGINT AS company_id, NULL::BIGINT AS parent_id, NULL::BIGINT AS manager_id
FROM hr_department d
WHERE (d.company_id = 1 AND d.id > 2) OR d.company_id IS NULL
