SELECT * FROM hr_contract
