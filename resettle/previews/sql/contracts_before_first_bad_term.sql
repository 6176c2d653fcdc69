SELECT id AS old_id, row_number() OVER (ORDER BY id) AS position
FROM hr_contract
WHERE company_id = 1
QUALIFY count(*) FILTER (date_end < date_start) OVER (ORDER BY id) = 0
