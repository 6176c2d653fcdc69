WITH RECURSIVE loaded AS (
    SELECT old_id, min(id) AS new_id FROM target_records WHERE model = 'hr.employee' GROUP BY old_id
),
people AS (SELECT id, parent_id, company_id, new_id FROM hr_employee LEFT JOIN loaded ON old_id = id),
walks AS (
    SELECT id AS start, [id] AS visited, parent_id AS next, NULL::BIGINT AS found
    FROM people WHERE company_id = 1 AND id > 1
    UNION ALL
    SELECT start, list_append(visited, p.id), p.parent_id, p.new_id
    FROM walks JOIN people p ON p.id = next
    WHERE found IS NULL AND NOT list_contains(visited, p.id)
)
SELECT start AS old_id, max(visited[-1]) FILTER (found IS NOT NULL) AS manager_old_id, max(found) AS parent_id,
       (max(len(visited) - 1) FILTER (found IS NOT NULL))::INT AS hops
FROM walks
GROUP BY start
