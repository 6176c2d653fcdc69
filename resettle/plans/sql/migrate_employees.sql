SELECT (SELECT coalesce(max(id), 0) FROM target_records WHERE model = 'hr.employee')
           + row_number() OVER (ORDER BY e.parent_id NULLS FIRST, e.id) AS id,
       e.id AS old_id, name, idc_no, NULL::BIGINT AS address_id, fingerprint_id, join_date::VARCHAR AS join_date,
       personal_mobile, personal_email, work_email, work_phone, NULL::BIGINT AS coach_id, NULL::BIGINT AS parent_id,
       coalesce((SELECT min(t.id) FROM target_records t WHERE t.model = 'hr.department' AND t.old_id = e.department_id),
                e.department_id) AS department_id,
       coalesce((SELECT min(t.id) FROM target_records t WHERE t.model = 'hr.job' AND t.active AND t.old_id = e.job_id),
                e.job_id) AS job_id,
       1::BIGINT AS resource_calendar_id, country_id, identification_id, passport_id,
       passport_expiry_date::VARCHAR AS passport_expiry_date, tin_no, hr_bank_account AS bank_account,
       blood_group_type AS blood_group, father_name, grand_father_name, mother_name, current_address, permanent_address,
       birthday::VARCHAR AS birthday, place_of_birth, gender, marital, children, completed_police_clearance,
       completed_pikaz_clearance, company_id, active
FROM hr_employee e
WHERE e.company_id = 1 AND e.id > 1
