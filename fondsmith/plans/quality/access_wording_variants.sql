-- Each rare access wording with the most similar common one, if that is similar enough.
-- uses: parsed_notes
WITH wordings AS (
    SELECT wording, count(*) AS notes, count(*) * 100 >= sum(count(*)) OVER () AS is_common,
        list_distinct([lower(word) FOR word IN regexp_extract_all(wording, '[A-Za-z0-9]+')]) AS words
    FROM parsed_notes
    WHERE note_type = 'accessrestrict' AND wording != ''
    GROUP BY wording
), uses AS (
    SELECT wording, notes, is_common, len(words) AS size, unnest(words) AS word FROM wordings
)
SELECT r.wording, c.wording AS common_wording,
    count(*) / (r.size + c.size - count(*)) AS similarity, r.notes
FROM uses r JOIN uses c USING (word)
WHERE c.is_common AND NOT r.is_common
GROUP BY r.wording, r.size, r.notes, c.wording, c.size
HAVING similarity >= 0.75
QUALIFY row_number() OVER (PARTITION BY r.wording ORDER BY similarity DESC, c.wording) = 1
