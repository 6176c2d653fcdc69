WITH staff AS (SELECT old_id, min(id) AS new_id FROM target_records WHERE model = 'hr.employee' GROUP BY old_id)
SELECT row_number() OVER (ORDER BY contacts, name, relationship NULLS FIRST, number NULLS FIRST) AS id,
       new_id AS contact_id, name, relationship, number
FROM emergency_contacts JOIN staff ON old_id = contacts
WHERE name IS NOT NULL
