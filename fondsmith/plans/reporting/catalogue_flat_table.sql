-- The faithful template row of every record.
-- uses: levelled_records, parsed_notes, extent_slots_aligned, report_dates, report_notes_by_type
WITH access_cells AS (
    SELECT archival_object_id,
        string_agg(wording, ',' ORDER BY id) AS access_restrict,
        string_agg(translate(restriction_types, '[]"', ''), ',' ORDER BY id)
            AS machine_actionable_restriction_type,
        string_agg(restriction_begin, ',' ORDER BY id) AS timebound_restriction_begin_date,
        string_agg(restriction_end, ',' ORDER BY id) AS timebound_restriction_end_date
    FROM parsed_notes
    WHERE note_type = 'accessrestrict'
    GROUP BY archival_object_id
)
SELECT id AS archival_object_id, level_term, repository, resource, uri AS archival_object_uri, title,
    x.* EXCLUDE (archival_object_id, omitted_extents),
    d.* EXCLUDE (archival_object_id),
    n.scope_content,
    NULL::VARCHAR AS use_standard_access_note,
    a.* EXCLUDE (archival_object_id),
    n.process_info, n.other_find_aid, n.arrangement
FROM levelled_records
LEFT JOIN extent_slots_aligned x ON x.archival_object_id = id
LEFT JOIN report_dates d ON d.archival_object_id = id
LEFT JOIN report_notes_by_type n ON n.archival_object_id = id
LEFT JOIN access_cells a ON a.archival_object_id = id
