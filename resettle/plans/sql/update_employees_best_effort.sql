WITH judged AS (
    SELECT t.*, s.name AS new_name, s.work_phone,
           CASE WHEN NOT coalesce(s.write_date > t.create_date, false) THEN 'untouched'
                WHEN replace(s.name, ' ', '') <> '' THEN 'updated'
                ELSE 'refused' END AS outcome
    FROM target_records t LEFT JOIN hr_employee s ON s.id = t.old_id
    WHERE t.model = 'hr.employee'
)
SELECT id, if(outcome = 'updated', new_name, name) AS name, email, if(outcome = 'updated', work_phone, phone) AS phone,
       outcome
FROM judged
