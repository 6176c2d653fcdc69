SELECT a.id, min(t.id) AS res_id, if(count(t.id) = 0, 'owner_unmapped', NULL) AS reason
FROM ir_attachment a LEFT JOIN target_records t ON t.model = 'hr.contract' AND t.old_id = a.res_id
WHERE res_model = 'hr.contract'
GROUP BY a.id
