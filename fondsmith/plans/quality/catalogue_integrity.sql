-- Ids that match no row of their target, and records at odds with their resource or parent.
WITH pointers (table_name, row_id, column_name, bad_value, target) AS (
    SELECT 'archival_object', id, 'root_record_id', root_record_id, 'resource' FROM archival_object
    UNION ALL SELECT 'archival_object', id, 'parent_id', parent_id, 'record' FROM archival_object
    UNION ALL SELECT 'archival_object', id, 'level_id', level_id, 'term' FROM archival_object
    UNION ALL SELECT 'record_date', id, 'date_type_id', date_type_id, 'term' FROM record_date
    UNION ALL SELECT 'record_date', id, 'label_id', label_id, 'term' FROM record_date
    UNION ALL SELECT 'record_extent', id, 'extent_type_id', extent_type_id, 'term' FROM record_extent
    UNION ALL SELECT 'record_extent', id, 'portion_id', portion_id, 'term' FROM record_extent
    UNION ALL SELECT name, id, 'archival_object_id', archival_object_id, 'record' FROM (
        SELECT 'record_date' AS name, id, archival_object_id FROM record_date
        UNION ALL SELECT 'record_extent', id, archival_object_id FROM record_extent
        UNION ALL SELECT 'record_note', id, archival_object_id FROM record_note)
), known (bad_value, target) AS (
    SELECT id, 'resource' FROM collection_resource
    UNION ALL SELECT id, 'record' FROM archival_object
    UNION ALL SELECT id, 'term' FROM enumeration_value
)
SELECT table_name, row_id, column_name, 'unknown' AS problem, bad_value
FROM pointers ANTI JOIN known USING (bad_value, target)
WHERE bad_value IS NOT NULL
UNION ALL
SELECT 'archival_object', r.id, 'repo_id', 'mismatch', r.repo_id
FROM archival_object r JOIN collection_resource c ON c.id = r.root_record_id
WHERE c.repo_id != r.repo_id
UNION ALL
SELECT 'archival_object', r.id, 'root_record_id', 'mismatch', r.root_record_id
FROM archival_object r JOIN archival_object p ON p.id = r.parent_id
WHERE p.root_record_id != r.root_record_id
