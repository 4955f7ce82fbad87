WITH w AS (
  SELECT Id, unnest(regexp_extract_all(text, '[\p{L}\p{N}_]+(?:-[\p{L}\p{N}_]+)*')) AS word FROM post_texts
)
SELECT word, count(*) AS occurrences, count(DISTINCT Id) AS posts FROM w GROUP BY word
