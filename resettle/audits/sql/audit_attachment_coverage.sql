WITH staff AS (SELECT id FROM hr_employee WHERE company_id = 1 AND id > 1),
owners(model, id, loaded) AS (
    SELECT 'hr.employee', id, id IN (FROM staff) FROM hr_employee
    UNION ALL SELECT 'employee.document', id, emp_id IN (FROM staff) FROM employee_document
    UNION ALL SELECT 'hr.contract', id, company_id = 1 AND employee_id IN (FROM staff) FROM hr_contract
),
judged AS (
    SELECT res_model, res_field, file_size,
           CASE WHEN (res_model = 'hr.contract' OR (res_model = 'hr.employee' AND res_field = 'image_1920')
                      OR (res_model = 'employee.document' AND res_field = 'name')) IS NOT TRUE THEN 'no_flow'
                WHEN o.id IS NULL THEN 'owner_unknown'
                WHEN loaded IS NOT TRUE THEN 'owner_not_loaded'
                WHEN res_model = 'hr.employee' AND a.id > min(a.id) OVER (PARTITION BY res_model, res_field, res_id)
                    THEN 'extra_photo'
                WHEN f.store_fname IS NULL THEN 'file_missing'
                ELSE 'covered' END AS fate
    FROM ir_attachment a
    LEFT JOIN owners o ON o.model = res_model AND o.id = res_id
    LEFT JOIN filestore f ON f.store_fname = a.store_fname
)
SELECT res_model, res_field, fate, count(*) AS n_attachments, coalesce(sum(file_size), 0)::BIGINT AS recorded_bytes
FROM judged
GROUP BY res_model, res_field, fate
