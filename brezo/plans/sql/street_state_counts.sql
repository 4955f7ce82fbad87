SELECT CAST(coalesce(state, 4) AS INTEGER) AS code,
       ['free', 'dense', 'congested', 'closed', 'unknown'][coalesce(state, 4) + 1] AS code_name,
       count(*) AS "rows",
       CAST(count(DISTINCT estat) + max(CASE WHEN estat IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS raw_values
FROM parsed GROUP BY ALL
