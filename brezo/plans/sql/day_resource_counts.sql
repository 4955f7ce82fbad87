SELECT resourceId, count(DISTINCT eventId) AS events
FROM booking_events
WHERE TRY_CAST(substr(created, 1, 10) AS DATE) = DATE '2023-01-15'
GROUP BY resourceId
