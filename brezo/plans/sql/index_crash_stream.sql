SELECT DISTINCT topic || '+' || CAST("partition" AS VARCHAR) || '+' || CAST("offset" AS VARCHAR) AS doc_id,
  unique_id, collision_id, crash_date, crash_time, person_id, person_type, person_injury,
  ped_role, person_sex
FROM records
