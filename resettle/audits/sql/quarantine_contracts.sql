WITH judged AS (
    SELECT c.id AS source_key, c.company_id,
           CASE WHEN round(wage) NOT BETWEEN -2147483648 AND 2147483647
                  OR round(site_lunch_allowance) NOT BETWEEN -2147483648 AND 2147483647
                  OR isnan(transportation) OR isnan(second_shift)
                  OR NOT (transportation >= -2147483648.5 AND transportation < 2147483647.5)
                  OR NOT (second_shift >= -2147483648.5 AND second_shift < 2147483647.5) THEN 'amount_unfit'
                WHEN e.id IS NULL THEN 'employee_unknown'
                WHEN date_start IS NULL THEN 'start_missing'
                WHEN date_end < date_start THEN 'ends_before_start' END AS reason
    FROM hr_contract c LEFT JOIN hr_employee e ON e.id = c.employee_id
)
FROM judged WHERE reason IS NOT NULL
