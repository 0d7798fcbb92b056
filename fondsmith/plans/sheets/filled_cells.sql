-- One row per template cell that is neither null nor empty.
SELECT * FROM (
    UNPIVOT (SELECT * EXCLUDE (file_path, submitted_at) FROM template_row)
    ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE cell
)
WHERE cell != ''
