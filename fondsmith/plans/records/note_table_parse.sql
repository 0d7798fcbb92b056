-- Every note in typed columns.
-- uses: parsed_notes
SELECT id AS note_id, archival_object_id,
    CASE WHEN notes IS NULL THEN 'missing' WHEN note IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
    note_type,
    if(note IS NULL, NULL, coalesce(json_array_length(note, '$.subnotes'), 0))::INT AS subnotes,
    wording, restriction_types, restriction_begin, restriction_end
FROM parsed_notes
