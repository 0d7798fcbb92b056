-- Counts of described file-level records per resource after the whole feed.
-- uses: change_feed_merge
SELECT resource_ref, count(*) AS records,
    count(*) FILTER (has_dates) AS with_dates,
    count(*) FILTER (has_extents) AS with_extents,
    count(*) FILTER (has_access) AS with_access_note,
    count(*) FILTER (has_dates AND has_extents AND has_access) AS with_all
FROM (
    SELECT coalesce(document ->> '$.resource.ref', '') AS resource_ref,
        json_array_length(document, '$.dates') > 0 AS has_dates,
        json_array_length(document, '$.extents') > 0 AS has_extents,
        list_contains(document ->> '$.notes[*].type', 'accessrestrict') AS has_access
    FROM (SELECT if(json_valid(record_json), record_json, NULL) AS document FROM change_feed_merge)
    WHERE contains(document ->> '$.level', 'file')
)
GROUP BY resource_ref
