WITH e AS (
  SELECT Id, unnest(regexp_extract_all(text, '[\x{10000}-\x{10FFFF}]')) AS emoji FROM post_texts
)
SELECT emoji, CAST(unicode(emoji) AS INTEGER) AS code, count(*) AS occurrences, count(DISTINCT Id) AS posts
FROM e GROUP BY emoji
