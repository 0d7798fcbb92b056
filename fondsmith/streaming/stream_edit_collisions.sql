-- Update rows and direct changes of one record at most an hour apart.
-- uses: update_rows
SELECT DISTINCT row_id, change_id, uri, change_kind, editor, submitted_at, changed_at
FROM update_rows JOIN record_change ON uri = archival_object_uri
WHERE changed_at BETWEEN submitted_at - INTERVAL 1 HOUR AND submitted_at + INTERVAL 1 HOUR
