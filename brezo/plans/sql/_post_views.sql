-- Shared CTEs for the post jobs (DuckDB): one text per distinct post.
post_texts AS (
  SELECT DISTINCT Id, Texto AS text FROM posts WHERE Texto IS NOT NULL
),
post_tokens AS (
  SELECT Id, regexp_extract_all(
    array_to_string(list_transform(list_filter(range(1, len(c) + 1), lambda i: NOT (
      i > 3 AND c[i] = c[i - 1] AND c[i] = c[i - 2] AND c[i] = c[i - 3])), lambda i: c[i]), ''),
    'https?://\S+|@[\p{L}\p{N}_]+|#[\p{L}\p{N}_-]+|\p{Nd}+(?:[.,]\p{Nd}+)?|[\p{L}\p{N}_]+(?:[''-][\p{L}\p{N}_]+)*|\.\.\.|\S'
  ) AS tokens
  FROM (SELECT Id, string_split(lower(text), '') AS c FROM post_texts)
),
lexicon AS (
  SELECT parts[1] AS word, arg_max(parts[2], line_no) AS polarity
  FROM (SELECT line_no, regexp_split_to_array(t, '\s+') AS parts
        FROM (SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM polarity_lexicon)
        WHERE t <> '' AND NOT starts_with(t, '#'))
  WHERE len(parts) = 2 GROUP BY parts[1]
),
lexicon_hits AS (
  SELECT i.Id,
         CAST(coalesce(h.p, 0) AS INTEGER) AS pos_hits, CAST(coalesce(h.n, 0) AS INTEGER) AS neg_hits
  FROM (SELECT DISTINCT Id FROM posts) i
  LEFT JOIN (
    SELECT t.Id, count(*) FILTER (WHERE l.polarity = 'positive') AS p,
           count(*) FILTER (WHERE l.polarity IS NOT NULL AND l.polarity <> 'positive') AS n
    FROM (SELECT Id, unnest(tokens) AS token FROM post_tokens) t
    LEFT JOIN lexicon l ON l.word = t.token GROUP BY t.Id
  ) h USING (Id)
),
lexicon_pairs AS (
  SELECT s.Id, s.Sentimiento AS label,
         CASE WHEN h.pos_hits > h.neg_hits THEN 'P' WHEN h.neg_hits > h.pos_hits THEN 'N' ELSE 'NONE' END AS predicted
  FROM (SELECT DISTINCT Id, Sentimiento FROM posts WHERE Sentimiento IS NOT NULL) s JOIN lexicon_hits h USING (Id)
)
