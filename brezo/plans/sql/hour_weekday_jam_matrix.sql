WITH r AS (SELECT hour, isodow(pdate) AS d, jam FROM readings WHERE hour BETWEEN 0 AND 23)
SELECT CAST(h.hour AS INTEGER) AS hour,
  CAST(coalesce(sum(jam) FILTER (WHERE d = 1), 0) AS BIGINT) AS monday,
  CAST(coalesce(sum(jam) FILTER (WHERE d = 2), 0) AS BIGINT) AS tuesday,
  CAST(coalesce(sum(jam) FILTER (WHERE d = 3), 0) AS BIGINT) AS wednesday,
  CAST(coalesce(sum(jam) FILTER (WHERE d = 4), 0) AS BIGINT) AS thursday,
  CAST(coalesce(sum(jam) FILTER (WHERE d = 5), 0) AS BIGINT) AS friday,
  CAST(coalesce(sum(jam) FILTER (WHERE d = 6), 0) AS BIGINT) AS saturday,
  CAST(coalesce(sum(jam) FILTER (WHERE d = 7), 0) AS BIGINT) AS sunday
FROM range(24) h(hour) LEFT JOIN r ON r.hour = h.hour
GROUP BY h.hour
