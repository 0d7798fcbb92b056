-- Where a record's rows and its document disagree.
-- uses: levelled_records, parsed_documents
WITH matched AS (
    SELECT uri, id, title, record_json, document
    FROM levelled_records FULL JOIN parsed_documents USING (uri)
), compared AS (
    SELECT uri,
        unnest(['title', 'dates', 'extents', 'notes']) AS issue,
        unnest([
            title,
            (SELECT count(*) FROM record_date WHERE archival_object_id = m.id)::VARCHAR,
            (SELECT count(*) FROM record_extent WHERE archival_object_id = m.id)::VARCHAR,
            (SELECT count(*) FROM record_note WHERE archival_object_id = m.id)::VARCHAR
        ]) AS table_value,
        unnest([
            document ->> '$.title',
            coalesce(json_array_length(document, '$.dates'), 0)::VARCHAR,
            coalesce(json_array_length(document, '$.extents'), 0)::VARCHAR,
            coalesce(json_array_length(document, '$.notes'), 0)::VARCHAR
        ]) AS document_value
    FROM matched m
    WHERE id IS NOT NULL AND document IS NOT NULL
)
SELECT * FROM compared WHERE table_value IS DISTINCT FROM document_value
UNION ALL
SELECT uri,
    CASE WHEN record_json IS NULL THEN 'no_document' WHEN id IS NULL THEN 'no_record'
         ELSE 'unreadable' END,
    NULL, NULL
FROM matched
WHERE id IS NULL OR document IS NULL
