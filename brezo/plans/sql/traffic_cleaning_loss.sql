SELECT count(*) AS "rows", count(state) AS kept, count(*) - count(state) AS removed,
       CASE WHEN count(*) > 0 THEN 100.0 * (count(*) - count(state)) / count(*) END AS removed_pct
FROM parsed
