WITH staff AS (FROM hr_employee WHERE company_id = 1 AND id > 1),
links AS (
    SELECT e.id, 'department_id' AS link, 'hr.department' AS model, department_id AS kept_id, d.name AS meant_name
    FROM staff e LEFT JOIN hr_department d ON d.id = e.department_id
    UNION ALL
    SELECT e.id, 'job_id', 'hr.job', job_id, j.name FROM staff e LEFT JOIN hr_job j ON j.id = e.job_id
)
SELECT l.id AS old_id, link, kept_id, meant_name, hit.name AS hit_name,
       CASE WHEN hit.id IS NULL THEN 'dangling'
            WHEN hit.old_id IS NULL THEN 'native_record'
            ELSE 'migrated_record' END AS effect
FROM links l
ANTI JOIN (FROM target_records WHERE model <> 'hr.job' OR active) x ON x.model = l.model AND x.old_id = kept_id
LEFT JOIN target_records hit ON hit.model = l.model AND hit.id = kept_id
WHERE kept_id IS NOT NULL
