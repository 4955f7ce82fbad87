WITH counts AS (
  SELECT CAST(timezone('UTC', booking_ts) AS DATE) AS date, resourceId, count(*) AS n
  FROM booked WHERE booking_ts IS NOT NULL AND resourceId IS NOT NULL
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
