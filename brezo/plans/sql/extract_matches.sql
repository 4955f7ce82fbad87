WITH s AS (
  SELECT Id,
         regexp_extract_all(text, '#([\p{L}\p{N}_-]+)', 0) AS m,
         regexp_extract_all(text, '#([\p{L}\p{N}_-]+)', 1) AS g,
         regexp_split_to_array(text, '#[\p{L}\p{N}_-]+') AS p
  FROM post_texts
), u AS (
  SELECT Id, m, g, p, unnest(range(1, len(m) + 1)) AS k FROM s
), v AS (
  SELECT Id, k, m[k] AS match, g[k] AS grp, length(p[k]) AS pre, length(p[k]) + length(m[k]) AS step FROM u
)
SELECT Id, CAST(k AS INTEGER) AS match_no, match, grp,
       CAST(sum(step) OVER (PARTITION BY Id ORDER BY k) - step + pre + 1 AS INTEGER) AS start,
       CAST(sum(step) OVER (PARTITION BY Id ORDER BY k) - step + pre + length(match) AS INTEGER) AS "end"
FROM v
