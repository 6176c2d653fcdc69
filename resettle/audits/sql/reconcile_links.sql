WITH links AS (
    SELECT t.model, t.id, unnest(['parent_id', 'coach_id']) AS link, 'hr.employee' AS linked_model,
           unnest([s.parent_id, s.coach_id]) AS source_link, unnest([t.parent_id, t.coach_id]) AS target_link
    FROM target_records t JOIN hr_employee s ON s.id = t.old_id WHERE t.model = 'hr.employee'
    UNION ALL
    SELECT t.model, t.id, unnest(['parent_id', 'manager_id']), unnest(['hr.department', 'hr.employee']),
           unnest([s.parent_id, s.manager_id]), unnest([t.parent_id, t.manager_id])
    FROM target_records t JOIN hr_department s ON s.id = t.old_id WHERE t.model = 'hr.department'
)
SELECT l.model, l.id, link, source_link, named.old_id AS mapped_back,
       CASE WHEN target_link IS NULL THEN 'missing'
            WHEN source_link IS NULL THEN 'extra'
            WHEN named.old_id = source_link THEN 'agrees'
            ELSE 'differs' END AS status
FROM links l LEFT JOIN target_records named ON named.model = linked_model AND named.id = target_link
WHERE coalesce(source_link, target_link) IS NOT NULL
