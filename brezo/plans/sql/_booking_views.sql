-- Shared CTEs for the booking reports (DuckDB): first delivery per event,
-- booking instant, and the current resource version.
first_delivery AS (
  SELECT * FROM booking_events
  QUALIFY row_number() OVER (PARTITION BY eventId ORDER BY created) = 1
),
booked AS (
  SELECT *, CASE WHEN regexp_matches(eventTime, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                 THEN TRY_CAST(eventTime AS TIMESTAMPTZ) END AS booking_ts
  FROM first_delivery
),
current_resource AS (
  SELECT * FROM rental_resources WHERE id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY created DESC, name DESC NULLS LAST, categoryId DESC NULLS LAST,
             providerId DESC NULLS LAST) = 1
)
