SELECT model, old_id, min(id) AS new_id, min(id) FILTER (active) AS active_id, count(*) AS n_copies
FROM target_records
WHERE old_id IS NOT NULL
GROUP BY model, old_id
