-- The cells that hold the separator with which the report joins their values.
-- uses: filled_cells
SELECT row_id, column_name, cell,
    CASE WHEN column_name LIKE 'date%'
           OR column_name IN ('scope_content', 'process_info', 'other_find_aid', 'arrangement')
            THEN len(string_split(cell, '; '))
         WHEN contains(column_name, 'restriction') THEN len(string_split(cell, ','))
    END::INT AS pieces
FROM filled_cells
WHERE pieces > 1
