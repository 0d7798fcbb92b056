-- The first access note met on the way up from each record.
-- uses: ancestor_pairs, parsed_notes
SELECT a.id AS archival_object_id, ancestor_id AS source_id, steps AS steps_up,
    count(*) OVER (PARTITION BY a.id, ancestor_id) AS source_notes, n.id AS note_id, wording
FROM ancestor_pairs a
JOIN parsed_notes n ON n.archival_object_id = ancestor_id
WHERE note_type = 'accessrestrict'
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY steps, n.id) = 1
