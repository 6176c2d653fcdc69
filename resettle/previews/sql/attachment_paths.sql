SELECT id, CASE WHEN store_fname <> '' AND NOT starts_with(store_fname, '/') AND NOT contains(store_fname, chr(0))
                 AND NOT list_contains(split(store_fname, '/'), '..') THEN 'filestore/' || store_fname END AS path
FROM ir_attachment
