SELECT empl_id,
       to_json(struct_pack(name, job_title, organization, contact_number, email, checked))::VARCHAR AS referee_json
FROM employee_references
