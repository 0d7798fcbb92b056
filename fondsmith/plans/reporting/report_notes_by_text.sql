-- Distinct wordings per record, sorted into cells by what the raw note text contains.
-- uses: parsed_notes
SELECT archival_object_id,
    string_agg(DISTINCT wording, '; ' ORDER BY wording) FILTER (is_scope) AS scope_content,
    string_agg(DISTINCT wording, '; ' ORDER BY wording) FILTER (is_process) AS process_info,
    string_agg(DISTINCT wording, '; ' ORDER BY wording) FILTER (is_aid) AS other_find_aid,
    string_agg(DISTINCT wording, '; ' ORDER BY wording) FILTER (is_order) AS arrangement
FROM (
    SELECT archival_object_id, wording,
        contains(notes, 'scopecontent') AS is_scope,
        contains(notes, 'processinfo') AS is_process,
        contains(notes, 'otherfindaid') AS is_aid,
        contains(notes, '"type":"arrangement"') AS is_order
    FROM parsed_notes
    WHERE archival_object_id IN (SELECT id FROM archival_object)
)
WHERE is_scope OR is_process OR is_aid OR is_order
GROUP BY archival_object_id
