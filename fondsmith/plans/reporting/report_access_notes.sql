-- The values of each record's access notes in note order.
-- uses: parsed_notes
SELECT archival_object_id,
    string_agg(wording, ',' ORDER BY id) AS access_restrict,
    string_agg(translate(restriction_types, '[]"', ''), ',' ORDER BY id)
        AS machine_actionable_restriction_type,
    string_agg(restriction_begin, ',' ORDER BY id) AS timebound_restriction_begin_date,
    string_agg(restriction_end, ',' ORDER BY id) AS timebound_restriction_end_date
FROM parsed_notes
WHERE contains(notes, 'accessrestrict') AND archival_object_id IN (SELECT id FROM archival_object)
GROUP BY archival_object_id
