-- The records in the default scope when the case of ASCII letters is ignored.
-- uses: levelled_records
SELECT r.id AS archival_object_id, c.id AS resource_id, identifier, level_term,
    contains(identifier, 'MS 343') AND contains(level_term, 'file') AS exact_case,
    row_number() OVER (
        PARTITION BY c.id ORDER BY parent_id NULLS FIRST, sibling_position NULLS FIRST, r.id
    ) AS order_in_resource
FROM levelled_records r
JOIN collection_resource c ON c.id = r.root_record_id
WHERE c.repo_id = 12
    AND regexp_matches(identifier, '[Mm][Ss] 343')
    AND regexp_matches(level_term, '[Ff][Ii][Ll][Ee]')
