SELECT count(*) AS "rows", 11 AS "columns" FROM booking_events
