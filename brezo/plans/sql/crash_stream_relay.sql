SELECT unique_id AS "key",
  regexp_replace(regexp_replace(CAST(json_object(
    'unique_id', unique_id, 'collision_id', collision_id, 'crash_date', crash_date,
    'crash_time', crash_time, 'person_id', person_id, 'person_type', person_type,
    'person_injury', person_injury, 'ped_role', ped_role, 'person_sex', person_sex) AS VARCHAR),
    '"[a-z_]+":null,?', '', 'g'), ',}$', '}') AS value
FROM records
