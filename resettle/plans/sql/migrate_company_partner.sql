SELECT s.*, true AS updated
FROM target_records t JOIN res_partner s ON s.id = t.id
WHERE t.model = 'res.partner' AND t.id = 1
UNION ALL BY NAME
SELECT id, name, email, phone, false AS updated FROM target_records WHERE model = 'res.partner' AND id <> 1
