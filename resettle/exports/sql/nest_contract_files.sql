WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY res_id ORDER BY id) AS n,
           dense_rank() OVER (ORDER BY res_id) AS contract_position
    FROM ir_attachment
    WHERE res_model = 'hr.contract' AND res_id IN (SELECT id FROM hr_contract WHERE company_id = 1)
)
SELECT res_id, (n - 1) // 1000 + 1 AS page, contract_position,
       list(struct_pack(name, path := store_fname) ORDER BY n) AS files
FROM numbered
GROUP BY ALL
