SELECT id, res_model, res_field, res_id, store_fname
FROM ir_attachment
WHERE res_model = 'hr.contract'
   OR (res_model = 'hr.employee' AND res_field = 'image_1920')
   OR (res_model = 'employee.document' AND res_field = 'name')
