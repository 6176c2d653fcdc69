WITH terms AS (
    SELECT id, employee_id, date_start, coalesce(date_end, DATE 'infinity') AS last_day
    FROM hr_contract
    WHERE company_id = 1 AND state IN ('open', 'close') AND last_day >= date_start
)
SELECT a.id, a.employee_id, count(*) AS n_overlaps
FROM terms a JOIN terms b ON a.employee_id = b.employee_id
WHERE a.id <> b.id AND a.date_start <= b.last_day AND b.date_start <= a.last_day
GROUP BY a.id, a.employee_id
