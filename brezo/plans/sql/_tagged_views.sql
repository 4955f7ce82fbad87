-- Shared CTEs for the tagged-corpus jobs (DuckDB): one row per token.
pieces AS (
  SELECT sent_id, list_filter(regexp_extract_all(text, '\S+'), lambda p: contains(p, '/')) AS ps
  FROM tagged_sentences
),
tokens AS (
  SELECT sent_id, CAST(i - 1 AS INTEGER) AS pos,
         regexp_extract(ps[i], '^(.*)/([^/]*)$', 1) AS word,
         regexp_extract(ps[i], '^(.*)/([^/]*)$', 2) AS tag
  FROM pieces, range(1, len(ps) + 1) r(i)
)
