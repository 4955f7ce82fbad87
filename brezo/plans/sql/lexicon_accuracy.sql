SELECT count(*) FILTER (WHERE label = predicted) AS "right",
       count(*) FILTER (WHERE label <> predicted) AS wrong,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE label = predicted) / count(*) END AS accuracy,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE label <> predicted) / count(*) END AS error_pct
FROM lexicon_pairs
