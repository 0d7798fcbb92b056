-- Every note with the members that jobs read; all null if its text is not one JSON object.
SELECT
    id, archival_object_id, notes, note,
    note ->> '$.type' AS note_type,
    note ->> '$.subnotes[0].content' AS wording,
    note ->> '$.rights_restriction.begin' AS restriction_begin,
    note ->> '$.rights_restriction.end' AS restriction_end,
    CASE WHEN json_type(note, '$.rights_restriction.local_access_restriction_type') = 'ARRAY' THEN
        coalesce(array_to_string(
            note ->> '$.rights_restriction.local_access_restriction_type[*]', ', '), '')
    END AS restriction_types
FROM (
    SELECT *,
        CASE WHEN json_valid(notes) AND regexp_matches(notes, '^\s*\{') THEN notes::JSON END AS note
    FROM record_note
)
