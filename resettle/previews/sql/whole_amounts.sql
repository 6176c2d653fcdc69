SELECT id, try_cast(wage::BIGINT AS INT) AS wage, try_cast(site_lunch_allowance::BIGINT AS INT) AS site_lunch_allowance,
       try_cast(try_cast(transportation AS BIGINT) AS INT) AS transportation,
       try_cast(try_cast(second_shift AS BIGINT) AS INT) AS second_shift
FROM hr_contract
