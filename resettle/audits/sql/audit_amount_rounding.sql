WITH decimals(company_id, amount, value) AS (
    SELECT company_id, 'wage', wage FROM hr_contract
    UNION ALL SELECT company_id, 'site_lunch_allowance', site_lunch_allowance FROM hr_contract
),
floats(company_id, amount, value) AS (
    SELECT company_id, 'transportation', transportation FROM hr_contract
    UNION ALL SELECT company_id, 'second_shift', second_shift FROM hr_contract
),
amounts AS (
    SELECT *, CASE WHEN round(value) BETWEEN -2147483648 AND 2147483647 THEN value::BIGINT END AS whole FROM decimals
    UNION ALL SELECT *, try_cast(try_cast(value AS BIGINT) AS INT) FROM floats
)
SELECT company_id, amount, count(*) - count(value) AS n_null, count(value) - count(whole) AS n_unfit,
       count(whole) AS n_fit, count(*) FILTER (value <> whole) AS n_changed,
       coalesce(fsum(value) FILTER (whole IS NOT NULL), 0) AS sum_before, coalesce(sum(whole), 0)::BIGINT AS sum_after
FROM amounts
GROUP BY company_id, amount
