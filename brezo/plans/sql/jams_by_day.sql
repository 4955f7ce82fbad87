SELECT pdate AS date, count(*) AS readings, CAST(sum(jam) AS BIGINT) AS jam_sum, avg(jam) AS jam_mean
FROM readings GROUP BY pdate
