WITH firsts AS (
  SELECT * FROM records WHERE unique_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY "partition", "offset") = 1
)
SELECT person_type, person_injury, count(DISTINCT unique_id) AS persons,
       count(DISTINCT collision_id) AS collisions
FROM firsts GROUP BY ALL
