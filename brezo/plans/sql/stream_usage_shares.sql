WITH s AS (
  SELECT strftime(timezone('UTC', booking_ts), '%Y-%m') AS date, resourceId,
         upper(trim(countryCode)) AS countryCode, sum(duration) AS t
  FROM booked
  WHERE booking_ts IS NOT NULL AND resourceId IS NOT NULL AND countryCode IS NOT NULL
    AND duration IS NOT NULL
  GROUP BY ALL
)
SELECT date, resourceId, countryCode,
       CASE WHEN sum(t) OVER (PARTITION BY date) <> 0
            THEN 100.0 * t / sum(t) OVER (PARTITION BY date) END AS usagePercentTotal,
       CASE WHEN sum(t) OVER (PARTITION BY date, countryCode) <> 0
            THEN 100.0 * t / sum(t) OVER (PARTITION BY date, countryCode) END AS usagePercentRelativeCountry,
       CAST(t AS BIGINT) AS totalDurationInSec
FROM s
