WITH keys AS (SELECT model, old_id, min(id) AS new_id FROM target_records GROUP BY ALL),
judged AS (
    SELECT c.id AS old_id, own.new_id AS loaded_id, e.new_id AS employee_id,
           CASE WHEN own.new_id IS NOT NULL THEN 'already_loaded'
                WHEN e.new_id IS NULL THEN 'no_employee'
                ELSE 'created' END AS status
    FROM hr_contract c
    LEFT JOIN keys own ON own.model = 'hr.contract' AND own.old_id = c.id
    LEFT JOIN keys e ON e.model = 'hr.employee' AND e.old_id = c.employee_id
    WHERE c.company_id = 1
)
SELECT old_id, status,
       if(status = 'created',
          (SELECT coalesce(max(id), 0) FROM target_records WHERE model = 'hr.contract')
              + row_number() OVER (PARTITION BY status ORDER BY old_id),
          loaded_id) AS id,
       employee_id
FROM judged
