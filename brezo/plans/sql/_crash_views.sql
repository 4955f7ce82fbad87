-- Shared CTEs for the collision jobs (DuckDB): decoded message values.
decoded AS (
  SELECT topic, "partition", "offset",
    CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
         THEN decode(value) END AS j
  FROM crash_messages
),
records AS (
  SELECT topic, "partition", "offset",
    j->>'unique_id' AS unique_id, j->>'collision_id' AS collision_id,
    j->>'crash_date' AS crash_date, j->>'crash_time' AS crash_time,
    j->>'person_id' AS person_id, j->>'person_type' AS person_type,
    j->>'person_injury' AS person_injury, j->>'ped_role' AS ped_role,
    j->>'person_sex' AS person_sex
  FROM decoded
)
