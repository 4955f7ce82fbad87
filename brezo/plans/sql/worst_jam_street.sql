WITH g AS (SELECT carrer AS street_name, sum(jam) AS s, avg(jam) AS m FROM readings GROUP BY carrer)
(SELECT 'sum' AS measure, street_name, CAST(s AS DOUBLE) AS value FROM g
 ORDER BY s DESC, street_name ASC NULLS LAST LIMIT 1)
UNION ALL
(SELECT 'mean' AS measure, street_name, m AS value FROM g
 ORDER BY m DESC, street_name ASC NULLS LAST LIMIT 1)
