-- Every digital object or link target with its status and its use.
-- uses: parsed_documents, object_titles
SELECT coalesce(o.uri, link) AS object_uri,
    CASE WHEN count(o.uri) = 0 THEN 'dangling' WHEN count(link) = 0 THEN 'unused'
         WHEN coalesce(min(title), '') = '' THEN 'untitled' ELSE 'ok' END AS status,
    min(title) AS title,
    count(link) AS links,
    count(DISTINCT l.uri) AS records,
    count(DISTINCT resource_uri) AS resources
FROM (SELECT uri, resource_uri, unnest(links) AS link FROM parsed_documents) l
FULL JOIN object_titles o ON o.uri = link
GROUP BY object_uri
