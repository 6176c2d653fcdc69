WITH hours AS (
    SELECT model, date_trunc('hour', create_date) AS hour_start, count(old_id) AS n_migrated,
           count(*) - count(old_id) AS n_native
    FROM target_records WHERE create_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(n_migrated) OVER (PARTITION BY model ORDER BY hour_start))::BIGINT AS migrated_so_far FROM hours
