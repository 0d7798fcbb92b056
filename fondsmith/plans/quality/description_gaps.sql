-- The file-level records that lack something, and what.
-- uses: lacking_elements
SELECT id AS archival_object_id, resource_id,
    concat_ws(',',
        if(no_title, 'title', NULL), if(no_date, 'date', NULL), if(no_extent, 'extent', NULL),
        if(no_scope, 'scope', NULL), if(no_access, 'access', NULL)) AS missing_elements,
    len(string_split(missing_elements, ','))::INT AS missing_count
FROM lacking_elements
WHERE missing_elements != ''
