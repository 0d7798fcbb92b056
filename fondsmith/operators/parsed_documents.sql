-- Every record document with its JSON value, null if unreadable, and its links.
SELECT *,
    list_filter(document ->> '$.instances[*].digital_object.ref', lambda link: link IS NOT NULL)
        AS links
FROM (
    SELECT *,
        CASE WHEN json_valid(record_json) AND regexp_matches(record_json, '^\s*\{')
            THEN record_json::JSON END AS document
    FROM record_document
)
