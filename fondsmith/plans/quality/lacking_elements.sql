-- Each file-level record with the elements of a minimum description that it lacks.
-- uses: levelled_records, named_extents, parsed_notes
SELECT id, repo_id, root_record_id AS resource_id,
    coalesce(title, '') = '' AS no_title,
    NOT EXISTS (FROM record_date WHERE archival_object_id = r.id
        AND (date_expression != '' OR date_begin != '')) AS no_date,
    NOT EXISTS (FROM named_extents WHERE archival_object_id = r.id
        AND number != '' AND unit IS NOT NULL AND portion IS NOT NULL) AS no_extent,
    NOT EXISTS (FROM parsed_notes WHERE archival_object_id = r.id
        AND note_type = 'scopecontent' AND wording != '') AS no_scope,
    NOT EXISTS (FROM parsed_notes WHERE archival_object_id = r.id
        AND note_type = 'accessrestrict' AND wording != '') AS no_access
FROM levelled_records r
WHERE contains(level_term, 'file')
