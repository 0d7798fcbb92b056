-- Where each record's parent chain ends.
-- uses: ancestor_pairs
SELECT id AS archival_object_id,
    CASE WHEN next_id IS NULL THEN 'rooted'
         WHEN list_contains(path, next_id) THEN 'cyclic' ELSE 'broken' END AS status,
    if(next_id IS NULL, ancestor_id, NULL) AS top_id,
    if(next_id IS NULL, steps, NULL) AS depth,
    if(next_id IS NULL, array_to_string(path, '/'), NULL) AS id_path
FROM ancestor_pairs
QUALIFY steps = max(steps) OVER (PARTITION BY id)
