WITH sized AS (
    SELECT id AS attachment_id, res_id,
           length(regexp_replace(base64(content), '(.{1,76})', '\1' || chr(10), 'g')) AS encoded_size
    FROM ir_attachment JOIN filestore USING (store_fname)
    WHERE res_model = 'hr.contract' AND res_id IS NOT NULL
)
SELECT *, (sum(encoded_size) OVER (ORDER BY res_id, attachment_id) - encoded_size)::BIGINT AS start_offset,
       start_offset // 65536 AS batch
FROM sized
