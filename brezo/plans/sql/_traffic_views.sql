-- Shared CTEs for the traffic jobs (DuckDB): typed readings.
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(estat), '^[+-]?[0-9]{1,9}$')
          AND TRY_CAST(trim(estat) AS INTEGER) BETWEEN 0 AND 3
         THEN TRY_CAST(trim(estat) AS INTEGER) END AS state,
    CASE WHEN regexp_matches(trim(hora), '^[+-]?[0-9]{1,9}$') THEN TRY_CAST(trim(hora) AS INTEGER) END AS hour,
    CASE WHEN regexp_matches(trim(minut), '^[+-]?[0-9]{1,9}$') THEN TRY_CAST(trim(minut) AS INTEGER) END AS minute,
    TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(trim("any") AS INTEGER), TRY_CAST(trim(mes) AS INTEGER),
                    TRY_CAST(trim(dia) AS INTEGER)) AS DATE) AS pdate
  FROM street_states
),
readings AS (
  SELECT *, CASE WHEN state IN (1, 2) THEN 1 ELSE 0 END AS jam
  FROM parsed WHERE state IS NOT NULL AND pdate IS NOT NULL
)
