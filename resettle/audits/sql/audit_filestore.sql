WITH files AS (
    SELECT store_fname, octet_length(content) AS n_bytes, suffix(store_fname, sha1(content)) AS intact FROM filestore
)
SELECT store_fname, count(id) AS n_attachments, n_bytes, count(*) FILTER (file_size <> n_bytes) AS n_wrong_size,
       CASE WHEN n_bytes IS NULL THEN 'missing'
            WHEN count(id) = 0 THEN 'orphan'
            WHEN n_bytes = 0 THEN 'empty'
            WHEN NOT intact THEN 'damaged'
            ELSE 'ok' END AS status
FROM ir_attachment FULL JOIN files USING (store_fname)
WHERE store_fname IS NOT NULL
GROUP BY store_fname, n_bytes, intact
