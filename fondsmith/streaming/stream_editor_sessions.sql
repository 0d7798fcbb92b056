-- Runs of one editor's changes with no pause of more than half an hour.
WITH marked AS (
    SELECT *,
        changed_at > lag(changed_at) OVER (PARTITION BY editor ORDER BY changed_at)
            + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT change_id, uri, editor, changed_at FROM record_change)
    WHERE editor IS NOT NULL
)
SELECT editor, min(changed_at) AS first_change, max(changed_at) AS last_change,
    count(*) AS changes, count(DISTINCT uri) AS records
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY editor ORDER BY changed_at) AS pauses
    FROM marked
)
GROUP BY editor, pauses
