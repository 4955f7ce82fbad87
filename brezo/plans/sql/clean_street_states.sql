SELECT id AS street_id, carrer AS street_name, pdate AS date, hour, minute,
       CASE WHEN pdate IS NOT NULL AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
            THEN pdate + make_time(hour, minute, 0) END AS ts,
       state,
       ['free', 'dense', 'congested', 'closed'][state + 1] AS state_name,
       CASE WHEN state IN (1, 2) THEN 1 ELSE 0 END AS jam
FROM parsed WHERE state IS NOT NULL
