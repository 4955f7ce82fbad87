-- Each person counts once, through the delivery with the smallest topic, partition and offset.
WITH persons AS (
  SELECT * FROM records WHERE unique_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY topic, "partition", "offset") = 1
)
SELECT collision_id, min(crash_date) AS crash_date, count(*) AS persons,
       count(*) FILTER (person_injury = 'Injured') AS injured,
       count(*) FILTER (person_injury = 'Killed') AS killed,
       count(*) FILTER (person_type = 'Pedestrian') AS pedestrians
FROM persons WHERE collision_id IS NOT NULL GROUP BY collision_id
