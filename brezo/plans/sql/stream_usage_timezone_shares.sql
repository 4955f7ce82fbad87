WITH s AS (
  SELECT strftime(timezone('UTC', b.booking_ts), '%Y-%m') AS date, b.resourceId,
         c.timeZone, sum(b.duration) AS t
  FROM booked b JOIN country_currencies c ON c.countryCode = upper(trim(b.countryCode))
  WHERE b.booking_ts IS NOT NULL AND b.resourceId IS NOT NULL AND b.countryCode IS NOT NULL
    AND b.duration IS NOT NULL AND c.timeZone IS NOT NULL
  GROUP BY ALL
)
SELECT date, resourceId, timeZone,
       CASE WHEN sum(t) OVER (PARTITION BY date) <> 0
            THEN 100.0 * t / sum(t) OVER (PARTITION BY date) END AS usagePercentTotal,
       CASE WHEN sum(t) OVER (PARTITION BY date, timeZone) <> 0
            THEN 100.0 * t / sum(t) OVER (PARTITION BY date, timeZone) END AS usagePercentRelativeTz,
       CAST(t AS BIGINT) AS totalDurationInSec
FROM s
