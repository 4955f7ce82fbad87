WITH w AS (
  SELECT unnest(regexp_extract_all(text, '[\p{L}\p{N}_]+')) AS word FROM post_texts
), c AS (
  SELECT word, string_split(word, '') AS ch FROM w
)
SELECT word, count(*) AS occurrences FROM c
WHERE len(list_filter(range(1, len(ch) - 1), lambda i: ch[i] = ch[i + 1] AND ch[i] = ch[i + 2])) > 0
GROUP BY word
