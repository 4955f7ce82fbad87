WITH r AS (
  SELECT unnest(regexp_extract_all(text, '[\p{L}\p{N}_*]+')) AS word FROM post_texts
)
SELECT word, count(*) AS occurrences FROM r
WHERE contains(word, '*') AND regexp_full_match(word, '[\p{L}\p{N}_].*[\p{L}\p{N}_]')
GROUP BY word
