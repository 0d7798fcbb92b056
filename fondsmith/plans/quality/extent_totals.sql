-- The summed extents of file-level records per resource and unit.
-- uses: levelled_records, named_extents
SELECT resource_id, if(magnitude IS NULL, coalesce(term, 'unknown'), 'bytes') AS unit,
    count(*) AS extents,
    count(*) - count(amount) AS unusable,
    sum(amount * pow(1000, coalesce(magnitude, 0))) AS total
FROM (
    SELECT root_record_id AS resource_id, unit AS term,
        list_position(['kilobytes', 'megabytes', 'gigabytes', 'terabytes'], unit) AS magnitude,
        if(regexp_full_match(number, '[0-9]+(\.[0-9]+)?'), try_cast(number AS DOUBLE), NULL) AS amount
    FROM named_extents x
    JOIN levelled_records r ON r.id = x.archival_object_id
    WHERE contains(level_term, 'file')
)
GROUP BY ALL
