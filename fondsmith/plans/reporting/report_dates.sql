-- The distinct values of each date field per record, a missing one as the empty text.
SELECT archival_object_id,
    array_to_string(list_sort(list(DISTINCT coalesce(COLUMNS('^date_.*'), ''))), '; ') AS "\0"
FROM (
    SELECT archival_object_id, date_expression, date_begin, date_end,
        (SELECT term FROM enumeration_value e WHERE e.id = d.date_type_id) AS date_type,
        (SELECT term FROM enumeration_value e WHERE e.id = d.label_id) AS date_label
    FROM record_date d
    WHERE archival_object_id IN (SELECT id FROM archival_object)
)
GROUP BY archival_object_id
