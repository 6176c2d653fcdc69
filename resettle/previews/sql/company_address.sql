SELECT * FROM res_partner WHERE id = 1
