SELECT t.id, s.name, s.email, s.phone, true AS updated
FROM target_records t JOIN res_company s ON s.id = t.id
WHERE t.model = 'res.company' AND t.id = 1
UNION ALL
SELECT id, name, email, phone, false FROM target_records WHERE model = 'res.company' AND id <> 1
