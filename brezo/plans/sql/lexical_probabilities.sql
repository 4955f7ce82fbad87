WITH p AS (SELECT word, tag, count(*) AS pair_count FROM tokens GROUP BY ALL)
SELECT word, tag, pair_count,
       pair_count / sum(pair_count) OVER (PARTITION BY word) AS p_tag_given_word,
       pair_count / sum(pair_count) OVER (PARTITION BY tag) AS p_word_given_tag
FROM p
