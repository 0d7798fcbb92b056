-- The depth-first order of each resource's records.
WITH RECURSIVE placed AS (
    SELECT id, parent_id, root_record_id,
        row_number() OVER (
            PARTITION BY parent_id, if(parent_id IS NULL, root_record_id, NULL)
            ORDER BY sibling_position NULLS FIRST, id) AS place
    FROM archival_object
), descent AS (
    SELECT id, root_record_id AS resource_id, [place] AS places FROM placed WHERE parent_id IS NULL
    UNION ALL
    SELECT c.id, resource_id, list_append(places, c.place)
    FROM descent p JOIN placed c ON c.parent_id = p.id
)
SELECT id AS archival_object_id, resource_id,
    row_number() OVER (PARTITION BY resource_id ORDER BY places) AS sequence_no,
    array_to_string(places, '.') AS outline
FROM descent
