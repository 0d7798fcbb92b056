-- The nearest series above each file-level record.
-- uses: ancestor_pairs, levelled_records
WITH nearest AS (
    SELECT a.id, s.id AS series_id, steps AS steps_up, s.title AS series_title,
        s.component_id AS series_component_id
    FROM ancestor_pairs a JOIN levelled_records s ON s.id = ancestor_id
    WHERE s.level_term = 'series'
    QUALIFY steps = min(steps) OVER (PARTITION BY a.id)
)
SELECT r.id AS archival_object_id, n.* EXCLUDE (id)
FROM levelled_records r LEFT JOIN nearest n ON n.id = r.id
WHERE contains(r.level_term, 'file')
