-- Venue spellings that differ only in case, spacing or punctuation.
WITH m AS (SELECT DISTINCT match_id, venue_name FROM match_details WHERE venue_name IS NOT NULL),
s AS (
    SELECT venue_name, COUNT(*) AS matches,
           trim(regexp_replace(regexp_replace(lower(venue_name), '[^\p{L}\p{N} ]', '', 'g'), ' +', ' ', 'g')) AS normal_name
    FROM m GROUP BY venue_name
)
SELECT normal_name, list_sort(list(venue_name)) AS spellings, CAST(SUM(matches) AS BIGINT) AS matches
FROM s
GROUP BY normal_name
HAVING COUNT(*) >= 2
