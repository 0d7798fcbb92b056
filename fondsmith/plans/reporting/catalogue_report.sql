-- The template row of each record in the default scope.
-- uses: levelled_records, extent_slots_text, report_dates, report_notes_by_text, report_access_notes
WITH selected AS (
    SELECT *, CASE WHEN repo_id = 12 THEN id END AS owner_id
    FROM levelled_records
    WHERE contains(level_term, 'file') AND root_record_id IN (
        SELECT id FROM collection_resource WHERE repo_id = 12 AND contains(identifier, 'MS 343'))
)
SELECT repository, resource, uri AS archival_object_uri, translate(title, '"', chr(39)) AS title,
    x.* EXCLUDE (archival_object_id),
    d.* EXCLUDE (archival_object_id),
    n.scope_content,
    NULL::VARCHAR AS use_standard_access_note,
    a.* EXCLUDE (archival_object_id),
    n.process_info, n.other_find_aid, n.arrangement,
    row_number() OVER (ORDER BY parent_id NULLS FIRST, sibling_position NULLS FIRST, id)
        AS report_order
FROM selected
LEFT JOIN extent_slots_text x ON x.archival_object_id = owner_id
LEFT JOIN report_dates d ON d.archival_object_id = owner_id
LEFT JOIN report_notes_by_text n ON n.archival_object_id = owner_id
LEFT JOIN report_access_notes a ON a.archival_object_id = owner_id
