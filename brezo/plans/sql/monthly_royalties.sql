WITH v AS (
  SELECT strftime(timezone('UTC', b.booking_ts), '%Y-%m') AS date, b.resourceId,
         r.providerId, r.promotion,
         CAST(round(CAST(b.itemPrice AS DECIMAL(38,10)), 2) AS DECIMAL(16,2))
           * u.usdPerUnit * CAST(k.percent AS DECIMAL(8,6)) AS value
  FROM booked b
  JOIN current_resource r ON r.id = b.resourceId
  LEFT JOIN rental_categories k ON k.categoryId = r.categoryId
  LEFT JOIN country_currencies c ON c.countryCode = upper(trim(b.countryCode))
  LEFT JOIN usd_rates u ON u.currency = c.currency
  WHERE b.booking_ts IS NOT NULL AND b.resourceId IS NOT NULL
)
SELECT date, providerId, resourceId,
       CAST(CASE WHEN bool_or(promotion) THEN 0 ELSE round(sum(value), 2) END AS DECIMAL(38,2)) AS amount
FROM v GROUP BY date, providerId, resourceId
