-- Changes per repository and UTC hour.
SELECT regexp_extract(uri, '^/repositories/[0-9]+') AS repository,
    date_trunc('hour', changed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS changes,
    count(*) FILTER (change_kind = 'delete') AS deletes,
    count(DISTINCT uri) AS records,
    count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_changes
FROM (SELECT DISTINCT * FROM record_change)
GROUP BY ALL
