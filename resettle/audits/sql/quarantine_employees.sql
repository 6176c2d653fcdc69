WITH judged AS (
    SELECT id, CASE WHEN coalesce(replace(name, ' ', ''), '') = '' THEN 'name_missing'
                    WHEN birthday > join_date THEN 'born_after_joining'
                    WHEN idc_no <> '' AND id > min(id) OVER (PARTITION BY idc_no) THEN 'badge_taken' END AS reason
    FROM hr_employee WHERE company_id = 1 AND id > 1
)
SELECT id AS source_key, reason IS NULL AS accepted, reason FROM judged
