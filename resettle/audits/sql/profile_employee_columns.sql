WITH columns AS (SELECT column_name FROM (DESCRIBE hr_employee) WHERE column_type = 'VARCHAR'),
cells AS (
    SELECT id, column_name, value FROM hr_employee
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        name, idc_no, fingerprint_id, personal_mobile, personal_email, work_email, work_phone, identification_id,
        passport_id, tin_no, hr_bank_account, blood_group_type, father_name, grand_father_name, mother_name,
        current_address, permanent_address, place_of_birth, gender, marital
    ))
)
SELECT column_name, count(id) - count(value) AS n_null, count(*) FILTER (value = '') AS n_empty,
       count(*) FILTER (prefix(value, ' ') OR suffix(value, ' ')) AS n_padded,
       count(*) FILTER (regexp_matches(value, '[\x00-\x1F]')) AS n_control,
       count(*) FILTER (regexp_matches(value, '[^\x00-\x7F]')) AS n_non_ascii,
       count(DISTINCT value) AS n_distinct, max(length(value))::INT AS max_length
FROM columns LEFT JOIN cells USING (column_name)
GROUP BY column_name
