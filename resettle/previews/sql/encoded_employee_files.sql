SELECT id, base64(content) AS payload
FROM ir_attachment LEFT JOIN filestore USING (store_fname)
WHERE (res_model = 'hr.employee' AND res_field = 'image_1920')
   OR (res_model = 'employee.document' AND res_field = 'name')
