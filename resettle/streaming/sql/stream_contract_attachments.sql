WITH loaded AS (SELECT old_id, min(id) AS new_id FROM target_records WHERE model = 'hr.contract' GROUP BY old_id)
SELECT a.id AS attachment_id,
       CASE WHEN content IS NULL THEN 'file_missing' WHEN new_id IS NULL THEN 'owner_unmapped'
            ELSE 'loaded' END AS outcome,
       if(outcome = 'loaded', new_id, NULL) AS contract_id,
       if(outcome = 'loaded', regexp_replace(base64(content), '(.{1,76})', '\1' || chr(10), 'g'), NULL) AS datas
FROM ir_attachment a
JOIN hr_contract c ON c.id = a.res_id
LEFT JOIN loaded ON old_id = c.id
LEFT JOIN filestore USING (store_fname)
WHERE res_model = 'hr.contract' AND c.company_id = 1
