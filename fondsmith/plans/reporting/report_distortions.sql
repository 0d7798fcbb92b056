-- The cells that differ between the text-matching and the faithful folds.
-- uses: extent_slots_text, extent_slots_aligned, report_notes_by_text, report_notes_by_type
WITH shown AS (
    UNPIVOT (FROM extent_slots_text FULL JOIN report_notes_by_text USING (archival_object_id))
    ON COLUMNS(* EXCLUDE (archival_object_id)) INTO NAME column_name VALUE reported
), held AS (
    UNPIVOT (FROM extent_slots_aligned FULL JOIN report_notes_by_type USING (archival_object_id))
    ON COLUMNS(* EXCLUDE (archival_object_id, omitted_extents)) INTO NAME column_name VALUE actual
)
SELECT archival_object_id, column_name, reported, actual
FROM shown FULL JOIN held USING (archival_object_id, column_name)
WHERE reported IS DISTINCT FROM actual
