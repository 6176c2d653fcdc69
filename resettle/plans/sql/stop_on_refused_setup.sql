WITH units AS (FROM hr_department WHERE (company_id = 1 AND id > 2) OR company_id IS NULL),
staff AS (SELECT id FROM hr_employee WHERE company_id = 1 AND id > 1),
contracts AS (SELECT id FROM hr_contract WHERE company_id = 1 AND employee_id IN (FROM staff)),
files AS (SELECT a.*, octet_length(content) AS n_bytes FROM ir_attachment a LEFT JOIN filestore USING (store_fname)),
photos AS (
    FROM files WHERE res_model = 'hr.employee' AND res_field = 'image_1920' AND res_id IN (FROM staff)
    QUALIFY row_number() OVER (PARTITION BY res_id ORDER BY id) = 1
),
setup(place, id, name) AS (
    SELECT 1, id, name FROM res_company WHERE id = 1
    UNION ALL SELECT 2, id, name FROM res_partner WHERE id = 1
    UNION ALL SELECT 3, id, name FROM hr_job WHERE company_id = 1 OR company_id IS NULL
    UNION ALL SELECT 4, id, name FROM units
),
loadable(place) AS (
    SELECT place FROM setup
    UNION ALL SELECT unnest([5, 7]) FROM staff
    UNION ALL SELECT 6 FROM units
    UNION ALL SELECT 8 FROM emergency_contacts WHERE name IS NOT NULL AND contacts IN (FROM staff)
    UNION ALL SELECT 9 FROM employee_references WHERE name IS NOT NULL AND empl_id IN (FROM staff)
    UNION ALL SELECT 10 FROM photos WHERE n_bytes > 0
    UNION ALL SELECT 11 FROM files JOIN employee_document d ON d.id = res_id
        WHERE res_model = 'employee.document' AND res_field = 'name' AND n_bytes >= 0 AND emp_id IN (FROM staff)
    UNION ALL SELECT 12 FROM contracts
    UNION ALL SELECT 13 FROM files WHERE res_model = 'hr.contract' AND n_bytes >= 0 AND res_id IN (FROM contracts)
),
sizes AS (SELECT place, count(*) AS n FROM loadable GROUP BY place),
refusals AS (
    SELECT place, count(*) AS n_refused, min(id) AS first_refused_id
    FROM setup WHERE replace(coalesce(name, ''), ' ', '') = '' GROUP BY place
),
flows(place, flow) AS (
    VALUES (1, 'migrate_company'), (2, 'migrate_company_partner'), (3, 'migrate_jobs'), (4, 'migrate_departments'),
           (5, 'migrate_employees'), (6, 'relink_departments'), (7, 'relink_employees'),
           (8, 'migrate_emergency_contacts'), (9, 'migrate_employee_references'), (10, 'migrate_employee_photos'),
           (11, 'migrate_employee_documents'), (12, 'migrate_contracts'), (13, 'migrate_contract_attachments')
)
SELECT flow,
       CASE WHEN place > min(place) FILTER (place > 1 AND refusals.n_refused > 0) OVER () THEN 'not_tried'
            WHEN refusals.n_refused IS NULL THEN 'done' WHEN place = 1 THEN 'passed_over' ELSE 'failed' END AS status,
       if(status = 'done', coalesce(n, 0), 0) AS n_written,
       if(status = 'not_tried', 0, coalesce(refusals.n_refused, 0)) AS n_refused,
       if(status = 'not_tried', NULL, refusals.first_refused_id) AS first_refused_id
FROM flows LEFT JOIN sizes USING (place) LEFT JOIN refusals USING (place)
