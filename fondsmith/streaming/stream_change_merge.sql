-- What stands for each record that the feed names.
-- uses: standing_versions
SELECT uri, lock_version, change_id, deleted, if(deleted, NULL, record_json) AS record_json
FROM standing_versions
WHERE in_feed
