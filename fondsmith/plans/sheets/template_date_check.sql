-- Invalid and reversed begin and end cells.
WITH pairs AS (
    SELECT row_id, 'date' AS pair, nullif(date_begin, '') AS begin_cell,
        nullif(date_end, '') AS end_cell
    FROM template_row
    UNION ALL
    SELECT row_id, 'restriction', nullif(timebound_restriction_begin_date, ''),
        nullif(timebound_restriction_end_date, '')
    FROM template_row
), periods AS (
    SELECT text, try_cast(left(text || '-01-01', 10) AS DATE) AS first_day,
        (first_day + CASE length(text) WHEN 4 THEN INTERVAL 1 YEAR WHEN 7 THEN INTERVAL 1 MONTH
            ELSE INTERVAL 1 DAY END)::DATE - 1 AS final_day
    FROM (SELECT DISTINCT unnest([begin_cell, end_cell]) AS text FROM pairs)
    WHERE regexp_full_match(text, '[0-9]{4}(-[0-9]{2}){0,2}') AND text NOT LIKE '0000%'
)
SELECT * FROM (
    SELECT row_id, pair,
        unnest([
            if(begin_cell IS NOT NULL AND b.first_day IS NULL, 'bad_begin', NULL),
            if(end_cell IS NOT NULL AND e.first_day IS NULL, 'bad_end', NULL),
            if(b.first_day > e.final_day, 'reversed', NULL)
        ]) AS problem,
        begin_cell, end_cell
    FROM pairs
    LEFT JOIN periods b ON b.text = begin_cell
    LEFT JOIN periods e ON e.text = end_cell
)
WHERE problem IS NOT NULL
