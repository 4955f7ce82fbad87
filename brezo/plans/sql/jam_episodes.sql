-- Unbroken runs of quarter hours in which a street has a dense or congested reading.
WITH jammed AS (
  SELECT DISTINCT id AS street_id, time_bucket(INTERVAL 15 MINUTE,
    pdate + to_hours(hour) + to_minutes(minute)) AS q
  FROM readings WHERE jam = 1 AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
), starts AS (
  SELECT *, CASE WHEN q - lag(q) OVER w = INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS opens
  FROM jammed WINDOW w AS (PARTITION BY street_id ORDER BY q)
), runs AS (
  SELECT *, sum(opens) OVER (PARTITION BY street_id ORDER BY q) AS run FROM starts
)
SELECT street_id, min(q) AS start_ts, max(q) + INTERVAL 15 MINUTE AS end_ts, count(*) AS quarters
FROM runs GROUP BY street_id, run
