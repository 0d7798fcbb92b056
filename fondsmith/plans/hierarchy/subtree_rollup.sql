-- Counts and years over everything beneath each rooted record that has a child.
-- uses: ancestor_pairs, levelled_records
WITH years AS (
    SELECT archival_object_id AS id, min(year) AS first_year, max(year) AS last_year
    FROM (
        SELECT archival_object_id,
            try_cast(regexp_extract(unnest([date_begin, date_end]), '^[0-9]{4}') AS INT) AS year
        FROM record_date
    )
    GROUP BY archival_object_id
)
SELECT ancestor_id AS archival_object_id,
    count(*) - 1 AS descendants,
    count(*) FILTER (steps > 0 AND contains(level_term, 'file')) AS file_descendants,
    max(steps) AS height,
    min(first_year) AS first_year,
    max(last_year) AS last_year
FROM ancestor_pairs JOIN levelled_records USING (id) LEFT JOIN years USING (id)
WHERE ancestor_id IN (SELECT id FROM ancestor_pairs WHERE next_id IS NULL)
GROUP BY ancestor_id
HAVING count(*) > 1
