WITH staff AS (SELECT old_id, min(id) AS new_id FROM target_records WHERE model = 'hr.employee' GROUP BY old_id)
SELECT (SELECT coalesce(max(id), 0) FROM target_records WHERE model = 'hr.contract')
           + row_number() OVER (ORDER BY c.id) AS id,
       c.id AS old_id, name, active, new_id AS employee_id, date_start::VARCHAR AS date_start,
       date_end::VARCHAR AS date_end, trial_date_end::VARCHAR AS trial_date_end, company_id, kanban_state,
       date_generated_from::DATE::VARCHAR AS date_generated_from, date_generated_to::DATE::VARCHAR AS date_generated_to,
       legal_leave, sick_leave, transportation::INT AS transportation, second_shift::INT AS second_shift,
       site_lunch_allowance::INT AS site_lunch_allowance, wage::INT AS wage, state, structure_type_id,
       (SELECT min(t.id) FROM target_records t WHERE t.model = 'hr.department' AND t.old_id = c.department_id)
           AS department_id,
       (SELECT min(t.id) FROM target_records t WHERE t.model = 'hr.job' AND t.active AND t.old_id = c.job_id) AS job_id,
       2::BIGINT AS contract_approver
FROM hr_contract c JOIN staff ON staff.old_id = c.employee_id
WHERE company_id = 1
