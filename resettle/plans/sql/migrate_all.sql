WITH jobs AS (FROM hr_job WHERE company_id = 1 OR company_id IS NULL),
units AS (FROM hr_department WHERE (company_id = 1 AND id > 2) OR company_id IS NULL),
staff AS (FROM hr_employee WHERE company_id = 1 AND id > 1),
contracts AS (SELECT *, employee_id IN (SELECT id FROM staff) AS loaded FROM hr_contract WHERE company_id = 1),
files AS (SELECT a.*, octet_length(content) AS n_bytes FROM ir_attachment a LEFT JOIN filestore USING (store_fname)),
photos AS (
    FROM files
    WHERE res_model = 'hr.employee' AND res_field = 'image_1920' AND res_id IN (SELECT id FROM staff)
    QUALIFY row_number() OVER (PARTITION BY res_id ORDER BY id) = 1
),
fates(flow, fate, n_unmapped) AS (
    SELECT 'migrate_company', 'written', 0
    UNION ALL SELECT 'migrate_company_partner', 'written', 0
    UNION ALL SELECT 'migrate_jobs', 'written', 0 FROM jobs
    UNION ALL SELECT 'migrate_departments', 'written', 0 FROM units
    UNION ALL SELECT 'migrate_employees', 'written',
        if(department_id IS NOT NULL AND department_id NOT IN (SELECT id FROM units), 1, 0)
        + if(job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM jobs), 1, 0) FROM staff
    UNION ALL SELECT 'relink_departments', 'written',
        if(parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM units), 1, 0)
        + if(manager_id IS NOT NULL AND manager_id NOT IN (SELECT id FROM staff), 1, 0) FROM units
    UNION ALL SELECT 'relink_employees', 'written',
        if(parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM staff), 1, 0)
        + if(coach_id IS NOT NULL AND coach_id NOT IN (SELECT id FROM staff), 1, 0) FROM staff
    UNION ALL SELECT 'migrate_emergency_contacts', if(contacts IN (SELECT id FROM staff), 'written', 'skipped'), 0
        FROM emergency_contacts WHERE name IS NOT NULL
    UNION ALL SELECT 'migrate_employee_references', if(empl_id IN (SELECT id FROM staff), 'written', 'skipped'), 0
        FROM employee_references WHERE name IS NOT NULL
    UNION ALL SELECT 'migrate_employee_photos',
        CASE WHEN n_bytes IS NULL THEN 'missing' WHEN n_bytes = 0 THEN 'skipped' ELSE 'written' END, 0 FROM photos
    UNION ALL SELECT 'migrate_employee_documents',
        CASE WHEN e.id <= 1 THEN 'skipped' WHEN n_bytes IS NULL THEN 'missing' ELSE 'written' END, 0
        FROM files JOIN employee_document d ON d.id = res_id JOIN hr_employee e ON e.id = d.emp_id
        WHERE res_model = 'employee.document' AND res_field = 'name' AND e.company_id = 1
    UNION ALL SELECT 'migrate_contracts', if(loaded, 'written', 'skipped'),
        if(department_id IS NOT NULL AND department_id NOT IN (SELECT id FROM units), 1, 0)
        + if(job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM jobs), 1, 0) FROM contracts
    UNION ALL SELECT 'migrate_contract_attachments',
        CASE WHEN n_bytes IS NULL THEN 'missing' WHEN loaded THEN 'written' ELSE 'skipped' END, 0
        FROM files JOIN contracts c ON c.id = res_id WHERE res_model = 'hr.contract'
),
flows(flow) AS (
    VALUES ('migrate_company'), ('migrate_company_partner'), ('migrate_jobs'), ('migrate_departments'),
           ('migrate_employees'), ('relink_departments'), ('relink_employees'), ('migrate_emergency_contacts'),
           ('migrate_employee_references'), ('migrate_employee_photos'), ('migrate_employee_documents'),
           ('migrate_contracts'), ('migrate_contract_attachments')
)
SELECT flow, count(*) FILTER (fate = 'written') AS n_written, count(*) FILTER (fate = 'missing') AS n_file_missing,
       count(*) FILTER (fate = 'skipped') AS n_skipped,
       coalesce(sum(n_unmapped) FILTER (fate = 'written'), 0)::BIGINT AS n_unmapped_links
FROM flows LEFT JOIN fates USING (flow)
GROUP BY flow
