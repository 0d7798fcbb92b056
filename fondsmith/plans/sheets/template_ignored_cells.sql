-- The filled cells that other cells of their row switch off.
-- uses: filled_cells
SELECT row_id, column_name, cell,
    CASE WHEN column_name LIKE 'extent%' AND NOT list_has_all(filled, [
                'extent_' || field || right(column_name, 2) FOR field IN ['number', 'type', 'portion']
            ]) THEN 'incomplete_extent'
         WHEN column_name LIKE 'date%' AND NOT list_has_all(filled, ['date_type', 'date_label'])
            THEN 'incomplete_date'
         WHEN contains(column_name, 'restrict') AND is_standard THEN 'standard_note_wins'
         WHEN contains(column_name, 'restrict') AND NOT list_contains(filled, 'access_restrict')
            THEN 'no_access_text'
    END AS reason
FROM (
    SELECT *, list(column_name) OVER its_row AS filled,
        bool_or(column_name = 'use_standard_access_note' AND cell = 'Y') OVER its_row AS is_standard
    FROM filled_cells
    WINDOW its_row AS (PARTITION BY row_id)
)
WHERE reason IS NOT NULL
