WITH seq AS (
  SELECT sent_id, pos, tag FROM tokens
  UNION ALL SELECT DISTINCT sent_id, -1, '<S>' FROM tokens
  UNION ALL SELECT sent_id, max(pos) + 1, '</S>' FROM tokens GROUP BY sent_id
),
pairs AS (
  SELECT tag AS first, lead(tag) OVER (PARTITION BY sent_id ORDER BY pos) AS second FROM seq
)
SELECT first, second, count(*) AS "count" FROM pairs WHERE second IS NOT NULL GROUP BY ALL
