SELECT id AS attachment_id, res_id AS source_res_id, name, store_fname
FROM ir_attachment
WHERE res_model = 'hr.contract' AND res_id IN (SELECT id FROM hr_contract WHERE company_id = 1)
