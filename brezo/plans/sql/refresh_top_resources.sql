-- Reports of the dates whose bookings first landed on 2023-01-15, over all deliveries up to that day.
WITH landed AS (
  SELECT *, CASE WHEN regexp_matches(eventTime, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                 THEN CAST(timezone('UTC', TRY_CAST(eventTime AS TIMESTAMPTZ)) AS DATE) END AS date
  FROM booking_events WHERE substr(created, 1, 10) <= '2023-01-15'
  QUALIFY row_number() OVER (PARTITION BY eventId ORDER BY created) = 1
), counts AS (
  SELECT date, resourceId, count(*) AS n FROM landed
  WHERE resourceId IS NOT NULL
    AND date IN (SELECT date FROM landed WHERE substr(created, 1, 10) = '2023-01-15' AND date IS NOT NULL)
  GROUP BY ALL
), ranked AS (
  SELECT CAST(row_number() OVER (PARTITION BY c.date, r.categoryId
                                 ORDER BY c.n DESC, c.resourceId) AS INTEGER) AS position,
         c.date, r.categoryId, k.categoryName, c.resourceId, r.name AS resourceName
  FROM counts c
  JOIN current_resource r ON r.id = c.resourceId
  JOIN rental_categories k ON k.categoryId = r.categoryId
)
SELECT * FROM ranked WHERE position <= 10
