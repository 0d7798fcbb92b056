-- Records whose normalised title an older sibling has too.
SELECT id AS archival_object_id, parent_id, title_key,
    min(id) OVER siblings AS original_id,
    count(*) OVER siblings AS group_size
FROM (
    SELECT id, parent_id,
        trim(regexp_replace(
            translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ"', 'abcdefghijklmnopqrstuvwxyz' || chr(39)),
            '[ \t\r\n]+', ' ', 'g'), ' ') AS title_key
    FROM archival_object
)
WHERE parent_id IS NOT NULL AND title_key != ''
WINDOW siblings AS (PARTITION BY parent_id, title_key)
QUALIFY id > original_id
