WITH RECURSIVE staff AS (FROM hr_employee WHERE company_id = 1 AND id > 1),
links AS (FROM (SELECT id AS a, unnest([parent_id, coach_id]) AS b FROM staff) WHERE b IN (SELECT id FROM staff)),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(id, origin) AS (
    SELECT id, id FROM staff WHERE id NOT IN (SELECT a FROM edges WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = id WHERE origin < b
),
waves AS (SELECT id AS old_id, min(origin) AS wave_id FROM reached GROUP BY id)
SELECT *, count(*) OVER (PARTITION BY wave_id) AS wave_size FROM waves
