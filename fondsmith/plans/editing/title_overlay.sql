-- Old and new title for each update row with a readable record.
-- uses: update_rows, parsed_documents
SELECT row_id, uri,
    document ->> '$.title' AS old_title,
    coalesce(nullif(title, ''), old_title) AS new_title,
    new_title IS DISTINCT FROM old_title AS changed
FROM update_rows JOIN parsed_documents ON uri = archival_object_uri
WHERE document IS NOT NULL
