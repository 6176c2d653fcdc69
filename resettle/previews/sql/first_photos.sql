SELECT res_id, id, store_fname
FROM ir_attachment
WHERE res_model = 'hr.employee' AND res_field = 'image_1920' AND res_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY res_id ORDER BY id) = 1
