SELECT id AS street_id, avg(jam) AS mean_all,
       avg(jam) FILTER (WHERE NOT pdate BETWEEN DATE '2023-03-16' AND DATE '2023-03-19') AS mean_outside,
       avg(jam) - avg(jam) FILTER (WHERE NOT pdate BETWEEN DATE '2023-03-16' AND DATE '2023-03-19') AS impact,
       avg(jam) - avg(jam) FILTER (WHERE NOT pdate BETWEEN DATE '2023-03-16' AND DATE '2023-03-19') > 0 AS affected
FROM readings GROUP BY id
