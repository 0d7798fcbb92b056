-- Counts of lacking elements per resource, per repository and overall.
-- uses: lacking_elements
SELECT
    CASE grouping(repo_id, resource_id) WHEN 0 THEN 'resource' WHEN 1 THEN 'repository' ELSE 'all'
    END AS grain,
    repo_id, resource_id, count(*) AS records,
    count(*) FILTER (no_title) AS no_title,
    count(*) FILTER (no_date) AS no_date,
    count(*) FILTER (no_extent) AS no_extent,
    count(*) FILTER (no_scope) AS no_scope,
    count(*) FILTER (no_access) AS no_access,
    count(*) FILTER (NOT (no_title OR no_date OR no_extent OR no_scope OR no_access)) AS complete,
    complete / records AS complete_share
FROM lacking_elements
GROUP BY ROLLUP (repo_id, resource_id)
HAVING count(*) > 0
