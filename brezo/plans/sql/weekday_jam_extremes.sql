WITH g AS (SELECT dayofweek(pdate) AS dow, dayname(pdate) AS weekday, CAST(sum(jam) AS BIGINT) AS jam_sum
           FROM readings GROUP BY ALL)
(SELECT 'worst' AS kind, weekday, jam_sum FROM g ORDER BY jam_sum DESC, dow LIMIT 1)
UNION ALL
(SELECT 'best' AS kind, weekday, jam_sum FROM g ORDER BY jam_sum ASC, dow LIMIT 1)
