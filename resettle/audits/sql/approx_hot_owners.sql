SELECT res_model, res_id, count(*) AS n_estimate
FROM ir_attachment
WHERE res_model IS NOT NULL AND res_id IS NOT NULL
GROUP BY res_model, res_id
QUALIFY count(*) * 100 >= sum(count(*)) OVER ()
