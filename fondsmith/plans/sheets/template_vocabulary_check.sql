-- The drop-down cells that are no term of their list.
-- uses: filled_cells
SELECT * FROM (
    SELECT row_id, column_name,
        regexp_extract(column_name, 'extent_(type|portion)|date_(type|label)|restriction_type')
            AS list_name,
        cell
    FROM filled_cells
) c
WHERE list_name != ''
    AND NOT EXISTS (FROM enumeration_value e WHERE e.list_name = c.list_name AND term = cell)
