-- Each create row compared with the parent that it names.
-- uses: levelled_records
SELECT row_id, p.id AS parent_id,
    if(p.id IS NULL, NULL, coalesce(t.repository = p.repository, false)) AS repository_matches,
    if(p.id IS NULL, NULL, coalesce(t.resource = p.resource, false)) AS resource_matches,
    if(p.id IS NULL, NULL, EXISTS (
        FROM archival_object c WHERE c.parent_id = p.id AND c.title = t.title AND c.title != ''
    )) AS title_exists
FROM template_row t
LEFT JOIN levelled_records p ON p.uri = t.archival_object_uri
WHERE contains(file_path, 'create')
