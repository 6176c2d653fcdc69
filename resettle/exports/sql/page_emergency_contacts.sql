WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY contacts ORDER BY name, relationship NULLS FIRST, number NULLS FIRST) AS n
    FROM emergency_contacts WHERE name IS NOT NULL
)
SELECT contacts AS old_emp_id, (n - 1) // 1000 + 1 AS page,
       list(struct_pack(name, relationship, number) ORDER BY n) AS contact_list
FROM numbered
GROUP BY ALL
