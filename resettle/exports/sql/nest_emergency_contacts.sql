WITH nested AS (
    SELECT contacts AS old_emp_id, count(*) AS n_contacts,
           list(struct_pack(name, relationship, number) ORDER BY name, relationship NULLS FIRST, number NULLS FIRST)
               AS contact_list
    FROM emergency_contacts WHERE name IS NOT NULL
    GROUP BY contacts
)
SELECT *, to_json(contact_list)::VARCHAR AS contact_json FROM nested
