SELECT id, strftime(date_generated_from, '%Y-%m-%d') AS date_generated_from,
       strftime(date_generated_to, '%Y-%m-%d') AS date_generated_to
FROM hr_contract
