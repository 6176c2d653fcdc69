SELECT store_fname, octet_length(content) AS n_bytes, base64(content) AS flat,
       regexp_replace(base64(content), '(.{1,76})', '\1' || chr(10), 'g') AS mime
FROM filestore
