WITH fields AS (
    SELECT t.id, t.old_id, unnest(['name', 'email', 'phone', 'active']) AS field,
           unnest([s.name, s.work_email, s.work_phone, s.active::VARCHAR]) AS source_value,
           unnest([t.name, t.email, t.phone, t.active::VARCHAR]) AS target_value
    FROM target_records t JOIN hr_employee s ON s.id = t.old_id
    WHERE t.model = 'hr.employee'
)
SELECT *, CASE WHEN source_value IS NULL OR target_value IS NULL THEN 'one_null'
               WHEN translate(source_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz')
                  = translate(target_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz') THEN 'format'
               ELSE 'value' END AS kind
FROM fields
WHERE source_value IS DISTINCT FROM target_value
