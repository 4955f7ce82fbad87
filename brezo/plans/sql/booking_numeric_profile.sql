SELECT 'duration' AS "column", count(CAST("duration" AS DOUBLE)) AS "count", avg(CAST("duration" AS DOUBLE)) AS mean,
  CASE WHEN count(CAST("duration" AS DOUBLE)) >= 2 THEN stddev_samp(CAST("duration" AS DOUBLE)) END AS stddev, min(CAST("duration" AS DOUBLE)) AS "min",
  quantile_cont(CAST("duration" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("duration" AS DOUBLE), 0.5) AS median, quantile_cont(CAST("duration" AS DOUBLE), 0.75) AS q3,
  max(CAST("duration" AS DOUBLE)) AS "max"
FROM booking_events
UNION ALL
SELECT 'itemPrice' AS "column", count(CAST("itemPrice" AS DOUBLE)) AS "count", avg(CAST("itemPrice" AS DOUBLE)) AS mean,
  CASE WHEN count(CAST("itemPrice" AS DOUBLE)) >= 2 THEN stddev_samp(CAST("itemPrice" AS DOUBLE)) END AS stddev, min(CAST("itemPrice" AS DOUBLE)) AS "min",
  quantile_cont(CAST("itemPrice" AS DOUBLE), 0.25) AS q1, quantile_cont(CAST("itemPrice" AS DOUBLE), 0.5) AS median, quantile_cont(CAST("itemPrice" AS DOUBLE), 0.75) AS q3,
  max(CAST("itemPrice" AS DOUBLE)) AS "max"
FROM booking_events
