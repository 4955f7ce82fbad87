SELECT hour, count(*) AS readings, CAST(sum(jam) AS BIGINT) AS jam_sum, avg(jam) AS jam_mean
FROM readings WHERE hour BETWEEN 0 AND 23 GROUP BY hour
