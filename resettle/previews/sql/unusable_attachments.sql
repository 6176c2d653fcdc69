SELECT 'attachments' AS flow, id AS source_key,
       CASE WHEN res_id IS NULL THEN 'no_owner'
            WHEN store_fname IS NULL THEN 'no_path'
            WHEN store_fname = '' OR starts_with(store_fname, '/') OR contains(store_fname, chr(0))
              OR list_contains(split(store_fname, '/'), '..') THEN 'unsafe_path' END AS reason
FROM ir_attachment
WHERE reason IS NOT NULL
  AND (res_model = 'hr.contract'
       OR (res_model = 'hr.employee' AND res_field = 'image_1920')
       OR (res_model = 'employee.document' AND res_field = 'name'))
