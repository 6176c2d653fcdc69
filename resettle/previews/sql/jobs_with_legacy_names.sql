SELECT t.id, t.old_id, if(j.id IS NULL, t.name, j.name) AS name, t.active
FROM target_records t LEFT JOIN hr_job j ON j.id = t.old_id
WHERE t.model = 'hr.job'
