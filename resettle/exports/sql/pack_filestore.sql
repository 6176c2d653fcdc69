SELECT id AS attachment_id, store_fname, octet_length(content) AS n_bytes, sha1(content) AS sha1
FROM ir_attachment LEFT JOIN filestore USING (store_fname)
