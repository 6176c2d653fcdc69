SELECT id, regexp_replace(base64(content), '(.{1,76})', '\1' || chr(10), 'g') AS payload
FROM ir_attachment LEFT JOIN filestore USING (store_fname)
WHERE res_model = 'hr.contract'
