SELECT 'countryCode' AS "column", count(*) FILTER (WHERE "countryCode" IS NULL) AS nulls, count(*) AS "rows" FROM booking_events
UNION ALL
SELECT 'created' AS "column", count(*) FILTER (WHERE "created" IS NULL) AS nulls, count(*) AS "rows" FROM booking_events
UNION ALL
SELECT 'duration' AS "column", count(*) FILTER (WHERE "duration" IS NULL) AS nulls, count(*) AS "rows" FROM booking_events
UNION ALL
SELECT 'eventId' AS "column", count(*) FILTER (WHERE "eventId" IS NULL) AS nulls, count(*) AS "rows" FROM booking_events
UNION ALL
SELECT 'eventTime' AS "column", count(*) FILTER (WHERE "eventTime" IS NULL) AS nulls, count(*) AS "rows" FROM booking_events
UNION ALL
SELECT 'externalId' AS "column", count(*) FILTER (WHERE "externalId" IS NULL) AS nulls, count(*) AS "rows" FROM booking_events
UNION ALL
SELECT 'itemPrice' AS "column", count(*) FILTER (WHERE "itemPrice" IS NULL OR isnan("itemPrice")) AS nulls, count(*) AS "rows" FROM booking_events
UNION ALL
SELECT 'processTime' AS "column", count(*) FILTER (WHERE "processTime" IS NULL) AS nulls, count(*) AS "rows" FROM booking_events
UNION ALL
SELECT 'resourceId' AS "column", count(*) FILTER (WHERE "resourceId" IS NULL) AS nulls, count(*) AS "rows" FROM booking_events
UNION ALL
SELECT 'tenantId' AS "column", count(*) FILTER (WHERE "tenantId" IS NULL) AS nulls, count(*) AS "rows" FROM booking_events
UNION ALL
SELECT 'userId' AS "column", count(*) FILTER (WHERE "userId" IS NULL) AS nulls, count(*) AS "rows" FROM booking_events
