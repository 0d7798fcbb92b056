-- Forty contiguous shards; a document belongs to the one that holds its middle byte.
WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size FROM documents
), placed AS (
    SELECT *,
        ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 40 // (2 * sum(size) OVER ()))::INT AS shard
    FROM sized
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM placed
