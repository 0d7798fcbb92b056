-- The state of each record's access notes on the default day.
-- uses: parsed_notes
WITH periods AS (
    SELECT text, try_cast(left(text || '-01-01', 10) AS DATE) AS first_day,
        (first_day + CASE length(text) WHEN 4 THEN INTERVAL 1 YEAR WHEN 7 THEN INTERVAL 1 MONTH
            ELSE INTERVAL 1 DAY END)::DATE - 1 AS final_day
    FROM (SELECT DISTINCT unnest([restriction_begin, restriction_end]) AS text FROM parsed_notes)
    WHERE regexp_full_match(text, '[0-9]{4}(-[0-9]{2}){0,2}') AND text NOT LIKE '0000%'
), states AS (
    SELECT archival_object_id, e.final_day,
        CASE WHEN e.final_day < DATE '2024-03-11' THEN 'expired'
             WHEN b.first_day > DATE '2024-03-11' THEN 'pending' ELSE 'active' END AS state
    FROM parsed_notes
    LEFT JOIN periods b ON b.text = restriction_begin
    LEFT JOIN periods e ON e.text = restriction_end
    WHERE note_type = 'accessrestrict' AND archival_object_id IN (SELECT id FROM archival_object)
)
SELECT archival_object_id,
    count(*) FILTER (state = 'active') AS active_notes,
    count(*) FILTER (state = 'pending') AS pending_notes,
    count(*) FILTER (state = 'expired') AS expired_notes,
    expired_notes = count(*) AS can_open,
    min(final_day) FILTER (state = 'active') AS next_expiry
FROM states
GROUP BY archival_object_id
