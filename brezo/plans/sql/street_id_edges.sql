WITH ids AS (
  SELECT DISTINCT TRY_CAST(trim(id) AS BIGINT) AS street_id FROM street_states
  WHERE regexp_matches(trim(id), '^[+-]?[0-9]{1,18}$')
)
SELECT * FROM (
  SELECT 'first' AS side, CAST(row_number() OVER (ORDER BY street_id) AS INTEGER) AS rank, street_id FROM ids
  UNION ALL
  SELECT 'last' AS side, CAST(row_number() OVER (ORDER BY street_id DESC) AS INTEGER) AS rank, street_id FROM ids
) WHERE rank <= 10
