SELECT id AS old_id, date_start, date_end, row_number() OVER (ORDER BY id) AS position
FROM hr_contract
WHERE company_id = 1
