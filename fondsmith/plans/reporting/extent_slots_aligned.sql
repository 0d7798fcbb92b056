-- Each record's first two extents, and the number of further ones.
-- uses: named_extents
SELECT archival_object_id,
    number[1] AS extent_number_1,
    unit[1] AS extent_type_1,
    portion[1] AS extent_portion_1,
    summary[1] AS extent_container_summary_1,
    number[2] AS extent_number_2,
    unit[2] AS extent_type_2,
    portion[2] AS extent_portion_2,
    summary[2] AS extent_container_summary_2,
    greatest(len(number) - 2, 0) AS omitted_extents
FROM (
    SELECT archival_object_id, list(COLUMNS('number|unit|portion|summary') ORDER BY id) AS "\0"
    FROM named_extents
    GROUP BY archival_object_id
)
