-- The title of every digital object; an unreadable one has none.
SELECT uri, CASE WHEN json_valid(record_json) THEN record_json ->> '$.title' END AS title
FROM digital_object
