SELECT t.id, a.id AS attachment_id, store_fname
FROM target_records t
LEFT JOIN ir_attachment a ON res_model = 'hr.employee' AND res_field = 'image_1920' AND res_id = t.old_id
WHERE t.model = 'hr.employee'
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY a.id) = 1
