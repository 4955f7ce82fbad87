WITH classes AS (SELECT label AS c FROM lexicon_pairs UNION SELECT predicted FROM lexicon_pairs),
counts AS (
  SELECT c,
         count(*) FILTER (WHERE p.label = c AND p.predicted = c) AS tp,
         count(*) FILTER (WHERE p.predicted = c) AS pn,
         count(*) FILTER (WHERE p.label = c) AS support
  FROM classes, lexicon_pairs p GROUP BY c
),
pr AS (
  SELECT c, CASE WHEN pn > 0 THEN tp / pn ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall, support
  FROM counts
),
per AS (
  SELECT c AS "class", precision, recall,
         CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
         CAST(support AS BIGINT) AS support
  FROM pr
)
SELECT * FROM per
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM per
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM per
