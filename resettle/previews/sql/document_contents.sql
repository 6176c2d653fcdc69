SELECT id, store_fname, content
FROM ir_attachment LEFT JOIN filestore USING (store_fname)
WHERE res_model = 'employee.document' AND res_field = 'name'
