SELECT countryCode, created, duration, eventId, eventTime, externalId, itemPrice,
       processTime, resourceId, tenantId, userId
FROM (SELECT *, row_number() OVER (PARTITION BY countryCode, created, duration, eventId, eventTime,
        externalId, itemPrice, processTime, resourceId, tenantId, userId) AS rn
      FROM booking_events)
WHERE rn > 1
