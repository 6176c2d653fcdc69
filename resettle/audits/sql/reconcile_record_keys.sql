WITH legacy(model, old_id, in_scope) AS (
    SELECT 'hr.job', id, company_id = 1 OR company_id IS NULL FROM hr_job
    UNION ALL SELECT 'hr.department', id, (company_id = 1 AND id > 2) OR company_id IS NULL FROM hr_department
    UNION ALL SELECT 'hr.employee', id, (company_id = 1 AND id > 1) IS TRUE FROM hr_employee
    UNION ALL SELECT 'hr.contract', id, (company_id = 1) IS TRUE FROM hr_contract
),
copies AS (
    SELECT model, old_id, count(*) AS n FROM target_records
    WHERE old_id IS NOT NULL AND model IN ('hr.job', 'hr.department', 'hr.employee', 'hr.contract')
    GROUP BY model, old_id
)
SELECT model, old_id, coalesce(n, 0) AS n_copies,
       CASE WHEN in_scope IS NULL THEN 'not_in_source'
            WHEN in_scope AND n IS NULL THEN 'missing'
            WHEN in_scope AND n > 1 THEN 'duplicated'
            WHEN NOT in_scope AND n > 0 THEN 'out_of_scope' END AS finding
FROM legacy FULL JOIN copies USING (model, old_id)
WHERE finding IS NOT NULL
