SELECT t.id, t.old_id, if(replace(d.name, ' ', '') <> '', d.name, t.name) AS name, t.active,
       if(d.id IS NULL OR replace(d.name, ' ', '') <> '', NULL, 'name_missing') AS reason
FROM target_records t LEFT JOIN hr_department d ON d.id = t.old_id
WHERE t.model = 'hr.department'
