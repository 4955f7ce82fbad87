WITH p AS (SELECT lower(word) AS word, tag, count(*) AS n FROM tokens GROUP BY ALL)
SELECT word, CAST(sum(n) AS BIGINT) AS total, map_from_entries(list((tag, n) ORDER BY tag)) AS tag_counts
FROM p GROUP BY word
