SELECT pdate AS date, CAST(sum(jam) AS BIGINT) AS jam_sum FROM readings
GROUP BY pdate ORDER BY jam_sum DESC, date LIMIT 1
