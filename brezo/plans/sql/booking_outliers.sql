WITH f AS (
  SELECT eventId, created, duration, itemPrice,
         coalesce(duration < 60 OR duration > 2592000, false) AS d,
         coalesce(itemPrice < 0.01 OR itemPrice > 1000000, false) AS p
  FROM booking_events
)
SELECT eventId, created, duration, itemPrice,
       CASE WHEN d AND p THEN 'both' WHEN d THEN 'duration' ELSE 'itemPrice' END AS reason
FROM f WHERE d OR p
