-- The snapshot after the whole feed.
-- uses: standing_versions
SELECT uri,
    CASE WHEN change_id IS NULL THEN 'kept' WHEN in_snapshot THEN 'replaced' ELSE 'inserted'
    END AS origin,
    lock_version, record_json
FROM standing_versions
WHERE NOT deleted
