-- Every record with its URI and the term of its level.
SELECT r.*, e.term AS level_term,
    '/repositories/' || r.repo_id AS repository,
    '/repositories/' || r.repo_id || '/resources/' || r.root_record_id AS resource,
    '/repositories/' || r.repo_id || '/archival_objects/' || r.id AS uri
FROM archival_object r
LEFT JOIN enumeration_value e ON e.id = r.level_id
