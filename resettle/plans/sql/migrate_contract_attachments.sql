WITH loaded AS (SELECT old_id, min(id) AS new_id FROM target_records WHERE model = 'hr.contract' GROUP BY old_id)
SELECT row_number() OVER (ORDER BY a.res_id, a.id) AS id, a.id AS attachment_id, new_id AS res_id, res_model, a.name,
       regexp_replace(base64(content), '(.{1,76})', '\1' || chr(10), 'g') AS datas
FROM ir_attachment a
JOIN hr_contract c ON c.id = a.res_id
JOIN loaded ON old_id = c.id
JOIN filestore USING (store_fname)
WHERE res_model = 'hr.contract' AND c.company_id = 1
