-- Each record with itself and every ancestor; a chain stops before it meets a record again.
WITH RECURSIVE walk AS (
    SELECT id, id AS ancestor_id, parent_id AS next_id, 0 AS steps, [id] AS path
    FROM archival_object
    UNION ALL
    SELECT w.id, p.id, p.parent_id, w.steps + 1, list_prepend(p.id, w.path)
    FROM walk w
    JOIN archival_object p ON p.id = w.next_id
    WHERE NOT list_contains(w.path, p.id)
)
SELECT * FROM walk
