SELECT countryCode, count(*) AS "rows" FROM booking_events GROUP BY countryCode
