-- The report as it reads after a trip through Latin-1 CSV files.
-- uses: catalogue_report
SELECT
    regexp_replace(
        regexp_replace(coalesce(COLUMNS('.+'), ''), '\r\n?', chr(10), 'g'), '[^\x00-\xFF]', '?', 'g'
    ) AS "\0",
    length(regexp_replace(concat(*COLUMNS(*)), '[\x00-\xFF]', '', 'g')) AS lost_characters
FROM (SELECT * EXCLUDE (report_order) FROM catalogue_report)
