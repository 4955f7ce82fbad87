SELECT * EXCLUDE (rn) FROM (
  SELECT *, CAST(substr(created, 1, 10) AS DATE) AS ingest_date,
         row_number() OVER (PARTITION BY CAST(substr(created, 1, 10) AS DATE), eventId
                            ORDER BY created DESC) AS rn
  FROM booking_events)
WHERE rn = 1
