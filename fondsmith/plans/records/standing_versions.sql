-- The version that stands for each record, deletions included; the snapshot wins a tie.
SELECT *,
    bool_or(change_id IS NULL) OVER (PARTITION BY uri) AS in_snapshot,
    bool_or(change_id IS NOT NULL) OVER (PARTITION BY uri) AS in_feed
FROM (
    SELECT uri, lock_version, change_id, change_kind = 'delete' AS deleted, record_json
    FROM record_change
    UNION ALL
    SELECT uri, lock_version, NULL, false, record_json FROM record_document
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY uri ORDER BY lock_version DESC, change_id DESC NULLS FIRST)
