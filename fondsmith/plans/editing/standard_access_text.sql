-- The default standard access note of every readable record.
-- uses: parsed_documents, object_titles
WITH linked AS (
    SELECT l.uri, nullif(if(count(*) = 1, min(title), min(title) || '-' || max(title)), '') AS title
    FROM (SELECT uri, unnest(links) AS link FROM parsed_documents) l
    LEFT JOIN object_titles o ON o.uri = link
    GROUP BY l.uri
    HAVING count(o.title) = count(*)
)
SELECT uri, len(links)::INT AS links,
    coalesce(title, nullif(document ->> '$.component_id', '')) AS subject,
    CASE WHEN title IS NOT NULL THEN 'linked' WHEN subject IS NOT NULL THEN 'component' ELSE 'none'
    END AS subject_source,
    concat('Originals are closed. Request a copy', ' of ' || subject, ' at the desk.') AS access_text
FROM parsed_documents LEFT JOIN linked USING (uri)
WHERE document IS NOT NULL
