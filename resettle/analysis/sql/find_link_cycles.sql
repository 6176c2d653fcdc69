WITH RECURSIVE links(link, id, next) AS (
    SELECT 'hr_department.parent_id', id, parent_id FROM hr_department
    UNION ALL SELECT 'hr_employee.parent_id', id, parent_id FROM hr_employee
    UNION ALL SELECT 'hr_employee.coach_id', id, coach_id FROM hr_employee
),
reached AS (
    FROM links
    UNION
    SELECT r.link, r.id, l.next FROM reached r JOIN links l ON l.link = r.link AND l.id = r.next
)
SELECT link, id, min(next) AS ring_id, count(*) AS ring_length
FROM reached
GROUP BY link, id
HAVING bool_or(next = id)
