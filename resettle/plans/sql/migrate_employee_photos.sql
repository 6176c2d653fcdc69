WITH photos AS (
    FROM ir_attachment
    WHERE res_model = 'hr.employee' AND res_field = 'image_1920'
    QUALIFY row_number() OVER (PARTITION BY res_id ORDER BY id) = 1
)
SELECT t.id, p.id AS attachment_id,
       CASE WHEN p.id IS NULL THEN 'no_photo'
            WHEN content IS NULL THEN 'file_missing'
            WHEN octet_length(content) = 0 THEN 'empty_file'
            ELSE 'set' END AS outcome,
       nullif(base64(content), '') AS image_1920
FROM target_records t
LEFT JOIN photos p ON p.res_id = t.old_id
LEFT JOIN filestore f ON f.store_fname = p.store_fname
WHERE t.model = 'hr.employee'
