-- Per repository, the records with several dates, extents or notes of one type.
-- uses: parsed_notes
SELECT repo_id, count(*) AS records,
    count(*) FILTER (dates > 1) AS multi_date,
    count(*) FILTER (extents > 1) AS multi_extent,
    count(*) FILTER (extents > 2) AS over_two_extents,
    count(*) FILTER (repeats_type) AS multi_note,
    count(*) FILTER (dates > 1 OR extents > 1 OR repeats_type) AS multi_any,
    multi_any / records AS multi_share
FROM (
    SELECT repo_id,
        (SELECT count(*) FROM record_date WHERE archival_object_id = r.id) AS dates,
        (SELECT count(*) FROM record_extent WHERE archival_object_id = r.id) AS extents,
        (SELECT count(note_type) > count(DISTINCT note_type)
         FROM parsed_notes WHERE archival_object_id = r.id) AS repeats_type
    FROM archival_object r
)
GROUP BY repo_id
