SELECT CAST(0 AS INTEGER) AS feature, count(features[1]) AS "count", count(*) - count(features[1]) AS nulls, avg(features[1]) AS mean,
  CASE WHEN count(features[1]) >= 2 THEN stddev_samp(features[1]) END AS stddev, min(features[1]) AS "min",
  quantile_cont(features[1], 0.25) AS q1, quantile_cont(features[1], 0.5) AS median, quantile_cont(features[1], 0.75) AS q3, max(features[1]) AS "max"
FROM train
UNION ALL
SELECT 1 AS feature, count(features[2]) AS "count", count(*) - count(features[2]) AS nulls, avg(features[2]) AS mean,
  CASE WHEN count(features[2]) >= 2 THEN stddev_samp(features[2]) END AS stddev, min(features[2]) AS "min",
  quantile_cont(features[2], 0.25) AS q1, quantile_cont(features[2], 0.5) AS median, quantile_cont(features[2], 0.75) AS q3, max(features[2]) AS "max"
FROM train
UNION ALL
SELECT 2 AS feature, count(features[3]) AS "count", count(*) - count(features[3]) AS nulls, avg(features[3]) AS mean,
  CASE WHEN count(features[3]) >= 2 THEN stddev_samp(features[3]) END AS stddev, min(features[3]) AS "min",
  quantile_cont(features[3], 0.25) AS q1, quantile_cont(features[3], 0.5) AS median, quantile_cont(features[3], 0.75) AS q3, max(features[3]) AS "max"
FROM train
UNION ALL
SELECT 3 AS feature, count(features[4]) AS "count", count(*) - count(features[4]) AS nulls, avg(features[4]) AS mean,
  CASE WHEN count(features[4]) >= 2 THEN stddev_samp(features[4]) END AS stddev, min(features[4]) AS "min",
  quantile_cont(features[4], 0.25) AS q1, quantile_cont(features[4], 0.5) AS median, quantile_cont(features[4], 0.75) AS q3, max(features[4]) AS "max"
FROM train
UNION ALL
SELECT 4 AS feature, count(features[5]) AS "count", count(*) - count(features[5]) AS nulls, avg(features[5]) AS mean,
  CASE WHEN count(features[5]) >= 2 THEN stddev_samp(features[5]) END AS stddev, min(features[5]) AS "min",
  quantile_cont(features[5], 0.25) AS q1, quantile_cont(features[5], 0.5) AS median, quantile_cont(features[5], 0.75) AS q3, max(features[5]) AS "max"
FROM train
UNION ALL
SELECT 5 AS feature, count(features[6]) AS "count", count(*) - count(features[6]) AS nulls, avg(features[6]) AS mean,
  CASE WHEN count(features[6]) >= 2 THEN stddev_samp(features[6]) END AS stddev, min(features[6]) AS "min",
  quantile_cont(features[6], 0.25) AS q1, quantile_cont(features[6], 0.5) AS median, quantile_cont(features[6], 0.75) AS q3, max(features[6]) AS "max"
FROM train
UNION ALL
SELECT 6 AS feature, count(features[7]) AS "count", count(*) - count(features[7]) AS nulls, avg(features[7]) AS mean,
  CASE WHEN count(features[7]) >= 2 THEN stddev_samp(features[7]) END AS stddev, min(features[7]) AS "min",
  quantile_cont(features[7], 0.25) AS q1, quantile_cont(features[7], 0.5) AS median, quantile_cont(features[7], 0.75) AS q3, max(features[7]) AS "max"
FROM train
UNION ALL
SELECT 7 AS feature, count(features[8]) AS "count", count(*) - count(features[8]) AS nulls, avg(features[8]) AS mean,
  CASE WHEN count(features[8]) >= 2 THEN stddev_samp(features[8]) END AS stddev, min(features[8]) AS "min",
  quantile_cont(features[8], 0.25) AS q1, quantile_cont(features[8], 0.5) AS median, quantile_cont(features[8], 0.75) AS q3, max(features[8]) AS "max"
FROM train
UNION ALL
SELECT 8 AS feature, count(features[9]) AS "count", count(*) - count(features[9]) AS nulls, avg(features[9]) AS mean,
  CASE WHEN count(features[9]) >= 2 THEN stddev_samp(features[9]) END AS stddev, min(features[9]) AS "min",
  quantile_cont(features[9], 0.25) AS q1, quantile_cont(features[9], 0.5) AS median, quantile_cont(features[9], 0.75) AS q3, max(features[9]) AS "max"
FROM train
UNION ALL
SELECT 9 AS feature, count(features[10]) AS "count", count(*) - count(features[10]) AS nulls, avg(features[10]) AS mean,
  CASE WHEN count(features[10]) >= 2 THEN stddev_samp(features[10]) END AS stddev, min(features[10]) AS "min",
  quantile_cont(features[10], 0.25) AS q1, quantile_cont(features[10], 0.5) AS median, quantile_cont(features[10], 0.75) AS q3, max(features[10]) AS "max"
FROM train
UNION ALL
SELECT 10 AS feature, count(features[11]) AS "count", count(*) - count(features[11]) AS nulls, avg(features[11]) AS mean,
  CASE WHEN count(features[11]) >= 2 THEN stddev_samp(features[11]) END AS stddev, min(features[11]) AS "min",
  quantile_cont(features[11], 0.25) AS q1, quantile_cont(features[11], 0.5) AS median, quantile_cont(features[11], 0.75) AS q3, max(features[11]) AS "max"
FROM train
UNION ALL
SELECT 11 AS feature, count(features[12]) AS "count", count(*) - count(features[12]) AS nulls, avg(features[12]) AS mean,
  CASE WHEN count(features[12]) >= 2 THEN stddev_samp(features[12]) END AS stddev, min(features[12]) AS "min",
  quantile_cont(features[12], 0.25) AS q1, quantile_cont(features[12], 0.5) AS median, quantile_cont(features[12], 0.75) AS q3, max(features[12]) AS "max"
FROM train
UNION ALL
SELECT 12 AS feature, count(features[13]) AS "count", count(*) - count(features[13]) AS nulls, avg(features[13]) AS mean,
  CASE WHEN count(features[13]) >= 2 THEN stddev_samp(features[13]) END AS stddev, min(features[13]) AS "min",
  quantile_cont(features[13], 0.25) AS q1, quantile_cont(features[13], 0.5) AS median, quantile_cont(features[13], 0.75) AS q3, max(features[13]) AS "max"
FROM train
UNION ALL
SELECT 13 AS feature, count(features[14]) AS "count", count(*) - count(features[14]) AS nulls, avg(features[14]) AS mean,
  CASE WHEN count(features[14]) >= 2 THEN stddev_samp(features[14]) END AS stddev, min(features[14]) AS "min",
  quantile_cont(features[14], 0.25) AS q1, quantile_cont(features[14], 0.5) AS median, quantile_cont(features[14], 0.75) AS q3, max(features[14]) AS "max"
FROM train
UNION ALL
SELECT 14 AS feature, count(features[15]) AS "count", count(*) - count(features[15]) AS nulls, avg(features[15]) AS mean,
  CASE WHEN count(features[15]) >= 2 THEN stddev_samp(features[15]) END AS stddev, min(features[15]) AS "min",
  quantile_cont(features[15], 0.25) AS q1, quantile_cont(features[15], 0.5) AS median, quantile_cont(features[15], 0.75) AS q3, max(features[15]) AS "max"
FROM train
UNION ALL
SELECT 15 AS feature, count(features[16]) AS "count", count(*) - count(features[16]) AS nulls, avg(features[16]) AS mean,
  CASE WHEN count(features[16]) >= 2 THEN stddev_samp(features[16]) END AS stddev, min(features[16]) AS "min",
  quantile_cont(features[16], 0.25) AS q1, quantile_cont(features[16], 0.5) AS median, quantile_cont(features[16], 0.75) AS q3, max(features[16]) AS "max"
FROM train
UNION ALL
SELECT 16 AS feature, count(features[17]) AS "count", count(*) - count(features[17]) AS nulls, avg(features[17]) AS mean,
  CASE WHEN count(features[17]) >= 2 THEN stddev_samp(features[17]) END AS stddev, min(features[17]) AS "min",
  quantile_cont(features[17], 0.25) AS q1, quantile_cont(features[17], 0.5) AS median, quantile_cont(features[17], 0.75) AS q3, max(features[17]) AS "max"
FROM train
UNION ALL
SELECT 17 AS feature, count(features[18]) AS "count", count(*) - count(features[18]) AS nulls, avg(features[18]) AS mean,
  CASE WHEN count(features[18]) >= 2 THEN stddev_samp(features[18]) END AS stddev, min(features[18]) AS "min",
  quantile_cont(features[18], 0.25) AS q1, quantile_cont(features[18], 0.5) AS median, quantile_cont(features[18], 0.75) AS q3, max(features[18]) AS "max"
FROM train
UNION ALL
SELECT 18 AS feature, count(features[19]) AS "count", count(*) - count(features[19]) AS nulls, avg(features[19]) AS mean,
  CASE WHEN count(features[19]) >= 2 THEN stddev_samp(features[19]) END AS stddev, min(features[19]) AS "min",
  quantile_cont(features[19], 0.25) AS q1, quantile_cont(features[19], 0.5) AS median, quantile_cont(features[19], 0.75) AS q3, max(features[19]) AS "max"
FROM train
UNION ALL
SELECT 19 AS feature, count(features[20]) AS "count", count(*) - count(features[20]) AS nulls, avg(features[20]) AS mean,
  CASE WHEN count(features[20]) >= 2 THEN stddev_samp(features[20]) END AS stddev, min(features[20]) AS "min",
  quantile_cont(features[20], 0.25) AS q1, quantile_cont(features[20], 0.5) AS median, quantile_cont(features[20], 0.75) AS q3, max(features[20]) AS "max"
FROM train
UNION ALL
SELECT 20 AS feature, count(features[21]) AS "count", count(*) - count(features[21]) AS nulls, avg(features[21]) AS mean,
  CASE WHEN count(features[21]) >= 2 THEN stddev_samp(features[21]) END AS stddev, min(features[21]) AS "min",
  quantile_cont(features[21], 0.25) AS q1, quantile_cont(features[21], 0.5) AS median, quantile_cont(features[21], 0.75) AS q3, max(features[21]) AS "max"
FROM train
UNION ALL
SELECT 21 AS feature, count(features[22]) AS "count", count(*) - count(features[22]) AS nulls, avg(features[22]) AS mean,
  CASE WHEN count(features[22]) >= 2 THEN stddev_samp(features[22]) END AS stddev, min(features[22]) AS "min",
  quantile_cont(features[22], 0.25) AS q1, quantile_cont(features[22], 0.5) AS median, quantile_cont(features[22], 0.75) AS q3, max(features[22]) AS "max"
FROM train
UNION ALL
SELECT 22 AS feature, count(features[23]) AS "count", count(*) - count(features[23]) AS nulls, avg(features[23]) AS mean,
  CASE WHEN count(features[23]) >= 2 THEN stddev_samp(features[23]) END AS stddev, min(features[23]) AS "min",
  quantile_cont(features[23], 0.25) AS q1, quantile_cont(features[23], 0.5) AS median, quantile_cont(features[23], 0.75) AS q3, max(features[23]) AS "max"
FROM train
UNION ALL
SELECT 23 AS feature, count(features[24]) AS "count", count(*) - count(features[24]) AS nulls, avg(features[24]) AS mean,
  CASE WHEN count(features[24]) >= 2 THEN stddev_samp(features[24]) END AS stddev, min(features[24]) AS "min",
  quantile_cont(features[24], 0.25) AS q1, quantile_cont(features[24], 0.5) AS median, quantile_cont(features[24], 0.75) AS q3, max(features[24]) AS "max"
FROM train
UNION ALL
SELECT 24 AS feature, count(features[25]) AS "count", count(*) - count(features[25]) AS nulls, avg(features[25]) AS mean,
  CASE WHEN count(features[25]) >= 2 THEN stddev_samp(features[25]) END AS stddev, min(features[25]) AS "min",
  quantile_cont(features[25], 0.25) AS q1, quantile_cont(features[25], 0.5) AS median, quantile_cont(features[25], 0.75) AS q3, max(features[25]) AS "max"
FROM train
UNION ALL
SELECT 25 AS feature, count(features[26]) AS "count", count(*) - count(features[26]) AS nulls, avg(features[26]) AS mean,
  CASE WHEN count(features[26]) >= 2 THEN stddev_samp(features[26]) END AS stddev, min(features[26]) AS "min",
  quantile_cont(features[26], 0.25) AS q1, quantile_cont(features[26], 0.5) AS median, quantile_cont(features[26], 0.75) AS q3, max(features[26]) AS "max"
FROM train
UNION ALL
SELECT 26 AS feature, count(features[27]) AS "count", count(*) - count(features[27]) AS nulls, avg(features[27]) AS mean,
  CASE WHEN count(features[27]) >= 2 THEN stddev_samp(features[27]) END AS stddev, min(features[27]) AS "min",
  quantile_cont(features[27], 0.25) AS q1, quantile_cont(features[27], 0.5) AS median, quantile_cont(features[27], 0.75) AS q3, max(features[27]) AS "max"
FROM train
UNION ALL
SELECT 27 AS feature, count(features[28]) AS "count", count(*) - count(features[28]) AS nulls, avg(features[28]) AS mean,
  CASE WHEN count(features[28]) >= 2 THEN stddev_samp(features[28]) END AS stddev, min(features[28]) AS "min",
  quantile_cont(features[28], 0.25) AS q1, quantile_cont(features[28], 0.5) AS median, quantile_cont(features[28], 0.75) AS q3, max(features[28]) AS "max"
FROM train
UNION ALL
SELECT 28 AS feature, count(features[29]) AS "count", count(*) - count(features[29]) AS nulls, avg(features[29]) AS mean,
  CASE WHEN count(features[29]) >= 2 THEN stddev_samp(features[29]) END AS stddev, min(features[29]) AS "min",
  quantile_cont(features[29], 0.25) AS q1, quantile_cont(features[29], 0.5) AS median, quantile_cont(features[29], 0.75) AS q3, max(features[29]) AS "max"
FROM train
UNION ALL
SELECT 29 AS feature, count(features[30]) AS "count", count(*) - count(features[30]) AS nulls, avg(features[30]) AS mean,
  CASE WHEN count(features[30]) >= 2 THEN stddev_samp(features[30]) END AS stddev, min(features[30]) AS "min",
  quantile_cont(features[30], 0.25) AS q1, quantile_cont(features[30], 0.5) AS median, quantile_cont(features[30], 0.75) AS q3, max(features[30]) AS "max"
FROM train
UNION ALL
SELECT 30 AS feature, count(features[31]) AS "count", count(*) - count(features[31]) AS nulls, avg(features[31]) AS mean,
  CASE WHEN count(features[31]) >= 2 THEN stddev_samp(features[31]) END AS stddev, min(features[31]) AS "min",
  quantile_cont(features[31], 0.25) AS q1, quantile_cont(features[31], 0.5) AS median, quantile_cont(features[31], 0.75) AS q3, max(features[31]) AS "max"
FROM train
UNION ALL
SELECT 31 AS feature, count(features[32]) AS "count", count(*) - count(features[32]) AS nulls, avg(features[32]) AS mean,
  CASE WHEN count(features[32]) >= 2 THEN stddev_samp(features[32]) END AS stddev, min(features[32]) AS "min",
  quantile_cont(features[32], 0.25) AS q1, quantile_cont(features[32], 0.5) AS median, quantile_cont(features[32], 0.75) AS q3, max(features[32]) AS "max"
FROM train
UNION ALL
SELECT 32 AS feature, count(features[33]) AS "count", count(*) - count(features[33]) AS nulls, avg(features[33]) AS mean,
  CASE WHEN count(features[33]) >= 2 THEN stddev_samp(features[33]) END AS stddev, min(features[33]) AS "min",
  quantile_cont(features[33], 0.25) AS q1, quantile_cont(features[33], 0.5) AS median, quantile_cont(features[33], 0.75) AS q3, max(features[33]) AS "max"
FROM train
UNION ALL
SELECT 33 AS feature, count(features[34]) AS "count", count(*) - count(features[34]) AS nulls, avg(features[34]) AS mean,
  CASE WHEN count(features[34]) >= 2 THEN stddev_samp(features[34]) END AS stddev, min(features[34]) AS "min",
  quantile_cont(features[34], 0.25) AS q1, quantile_cont(features[34], 0.5) AS median, quantile_cont(features[34], 0.75) AS q3, max(features[34]) AS "max"
FROM train
UNION ALL
SELECT 34 AS feature, count(features[35]) AS "count", count(*) - count(features[35]) AS nulls, avg(features[35]) AS mean,
  CASE WHEN count(features[35]) >= 2 THEN stddev_samp(features[35]) END AS stddev, min(features[35]) AS "min",
  quantile_cont(features[35], 0.25) AS q1, quantile_cont(features[35], 0.5) AS median, quantile_cont(features[35], 0.75) AS q3, max(features[35]) AS "max"
FROM train
UNION ALL
SELECT 35 AS feature, count(features[36]) AS "count", count(*) - count(features[36]) AS nulls, avg(features[36]) AS mean,
  CASE WHEN count(features[36]) >= 2 THEN stddev_samp(features[36]) END AS stddev, min(features[36]) AS "min",
  quantile_cont(features[36], 0.25) AS q1, quantile_cont(features[36], 0.5) AS median, quantile_cont(features[36], 0.75) AS q3, max(features[36]) AS "max"
FROM train
UNION ALL
SELECT 36 AS feature, count(features[37]) AS "count", count(*) - count(features[37]) AS nulls, avg(features[37]) AS mean,
  CASE WHEN count(features[37]) >= 2 THEN stddev_samp(features[37]) END AS stddev, min(features[37]) AS "min",
  quantile_cont(features[37], 0.25) AS q1, quantile_cont(features[37], 0.5) AS median, quantile_cont(features[37], 0.75) AS q3, max(features[37]) AS "max"
FROM train
UNION ALL
SELECT 37 AS feature, count(features[38]) AS "count", count(*) - count(features[38]) AS nulls, avg(features[38]) AS mean,
  CASE WHEN count(features[38]) >= 2 THEN stddev_samp(features[38]) END AS stddev, min(features[38]) AS "min",
  quantile_cont(features[38], 0.25) AS q1, quantile_cont(features[38], 0.5) AS median, quantile_cont(features[38], 0.75) AS q3, max(features[38]) AS "max"
FROM train
