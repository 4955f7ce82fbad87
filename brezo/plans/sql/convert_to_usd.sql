SELECT b.eventId, upper(trim(b.countryCode)) AS countryCode, c.currency, u.usdPerUnit,
       b.itemPrice,
       CAST(CAST(round(CAST(b.itemPrice AS DECIMAL(38,10)), 2) AS DECIMAL(16,2)) * u.usdPerUnit
            AS DECIMAL(38,8)) AS amountUsd
FROM first_delivery b
LEFT JOIN country_currencies c ON c.countryCode = upper(trim(b.countryCode))
LEFT JOIN usd_rates u ON u.currency = c.currency
