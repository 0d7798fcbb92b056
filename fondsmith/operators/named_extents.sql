-- The extents of existing records, with terms in place of ids.
SELECT x.id, x.archival_object_id, x.extent_number AS number, x.container_summary AS summary,
    (SELECT term FROM enumeration_value e WHERE e.id = x.extent_type_id) AS unit,
    (SELECT term FROM enumeration_value e WHERE e.id = x.portion_id) AS portion
FROM record_extent x
WHERE x.archival_object_id IN (SELECT id FROM archival_object)
