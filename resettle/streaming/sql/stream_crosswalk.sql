SELECT model, old_id, min(id) AS new_id, first(create_date ORDER BY id) AS loaded_at, count(*) AS n_copies
FROM target_records
WHERE old_id IS NOT NULL
GROUP BY model, old_id
