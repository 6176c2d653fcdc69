WITH RECURSIVE papers AS (
    SELECT id, unnest([1, 2, 3]) AS paper,
           upper(regexp_replace(unnest([identification_id, passport_id, tin_no]), '[^A-Za-z0-9]', '', 'g')) AS number
    FROM hr_employee
),
edges AS (
    SELECT x.id AS a, y.id AS b FROM papers x JOIN papers y USING (paper, number)
    WHERE length(number) >= 6 AND x.id <> y.id
),
reached(id, other) AS (
    FROM edges
    UNION
    SELECT id, b FROM reached JOIN edges ON a = other
)
SELECT id, min(other) AS person_id, count(*) AS group_size FROM reached GROUP BY id
