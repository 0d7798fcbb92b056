-- Update targets that are unknown or named more than once.
-- uses: update_rows
SELECT coalesce(archival_object_uri, '') AS uri,
    bool_or(coalesce(archival_object_uri, '') IN (SELECT uri FROM record_document)) AS target_exists,
    count(*) AS sheet_rows,
    count(DISTINCT file_path) AS sheets,
    min(row_id) AS first_row_id,
    concat_ws(',',
        if(count(DISTINCT title) > 1, 'title', NULL),
        if(count(DISTINCT extent_number_1) > 1, 'extent_number_1', NULL),
        if(count(DISTINCT extent_type_1) > 1, 'extent_type_1', NULL),
        if(count(DISTINCT extent_portion_1) > 1, 'extent_portion_1', NULL),
        if(count(DISTINCT extent_container_summary_1) > 1, 'extent_container_summary_1', NULL),
        if(count(DISTINCT extent_number_2) > 1, 'extent_number_2', NULL),
        if(count(DISTINCT extent_type_2) > 1, 'extent_type_2', NULL),
        if(count(DISTINCT extent_portion_2) > 1, 'extent_portion_2', NULL),
        if(count(DISTINCT extent_container_summary_2) > 1, 'extent_container_summary_2', NULL),
        if(count(DISTINCT date_expression) > 1, 'date_expression', NULL),
        if(count(DISTINCT date_begin) > 1, 'date_begin', NULL),
        if(count(DISTINCT date_end) > 1, 'date_end', NULL),
        if(count(DISTINCT date_type) > 1, 'date_type', NULL),
        if(count(DISTINCT date_label) > 1, 'date_label', NULL),
        if(count(DISTINCT scope_content) > 1, 'scope_content', NULL),
        if(count(DISTINCT use_standard_access_note) > 1, 'use_standard_access_note', NULL),
        if(count(DISTINCT access_restrict) > 1, 'access_restrict', NULL),
        if(count(DISTINCT machine_actionable_restriction_type) > 1,
            'machine_actionable_restriction_type', NULL),
        if(count(DISTINCT timebound_restriction_begin_date) > 1,
            'timebound_restriction_begin_date', NULL),
        if(count(DISTINCT timebound_restriction_end_date) > 1,
            'timebound_restriction_end_date', NULL),
        if(count(DISTINCT process_info) > 1, 'process_info', NULL),
        if(count(DISTINCT other_find_aid) > 1, 'other_find_aid', NULL),
        if(count(DISTINCT arrangement) > 1, 'arrangement', NULL)
    ) AS clashing_columns
FROM (SELECT row_id, nullif(COLUMNS(* EXCLUDE (row_id, submitted_at)), '') FROM update_rows)
GROUP BY 1
HAVING sheet_rows > 1 OR NOT target_exists
