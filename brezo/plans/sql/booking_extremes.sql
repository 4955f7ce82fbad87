WITH long AS (
  SELECT 'duration' AS "column", CAST(duration AS DOUBLE) AS value FROM booking_events WHERE duration IS NOT NULL
  UNION ALL
  SELECT 'itemPrice', itemPrice FROM booking_events WHERE itemPrice IS NOT NULL
)
SELECT * FROM (
  SELECT "column", 'largest' AS side,
         CAST(row_number() OVER (PARTITION BY "column" ORDER BY value DESC) AS INTEGER) AS rank, value FROM long
  UNION ALL
  SELECT "column", 'smallest' AS side,
         CAST(row_number() OVER (PARTITION BY "column" ORDER BY value ASC) AS INTEGER) AS rank, value FROM long
) WHERE rank <= 10
