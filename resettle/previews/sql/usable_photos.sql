SELECT id, store_fname, octet_length(content) AS n_bytes
FROM ir_attachment JOIN filestore USING (store_fname)
WHERE res_model = 'hr.employee' AND res_field = 'image_1920' AND n_bytes > 0
