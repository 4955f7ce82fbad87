-- Shared CTEs for the connection jobs (DuckDB): parsed valid lines.
split AS (
  SELECT line_no, source, line,
         string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',') AS f
  FROM net_connections
),
recs AS (
  SELECT line_no, source, f[2] AS protocol, f[3] AS service, f[4] AS flag, f[42] AS label,
         CASE WHEN contains(f[42], 'normal') THEN 0 ELSE 1 END AS attack,
         [TRY_CAST(f[1] AS DOUBLE), TRY_CAST(f[5] AS DOUBLE), TRY_CAST(f[6] AS DOUBLE), TRY_CAST(f[7] AS DOUBLE), TRY_CAST(f[8] AS DOUBLE), TRY_CAST(f[9] AS DOUBLE), TRY_CAST(f[10] AS DOUBLE), TRY_CAST(f[11] AS DOUBLE), TRY_CAST(f[12] AS DOUBLE), TRY_CAST(f[13] AS DOUBLE), TRY_CAST(f[14] AS DOUBLE), TRY_CAST(f[15] AS DOUBLE), TRY_CAST(f[16] AS DOUBLE), TRY_CAST(f[17] AS DOUBLE), TRY_CAST(f[18] AS DOUBLE), TRY_CAST(f[19] AS DOUBLE), TRY_CAST(f[20] AS DOUBLE), TRY_CAST(f[21] AS DOUBLE), TRY_CAST(f[22] AS DOUBLE), TRY_CAST(f[23] AS DOUBLE), TRY_CAST(f[24] AS DOUBLE), TRY_CAST(f[25] AS DOUBLE), TRY_CAST(f[26] AS DOUBLE), TRY_CAST(f[27] AS DOUBLE), TRY_CAST(f[28] AS DOUBLE), TRY_CAST(f[29] AS DOUBLE), TRY_CAST(f[30] AS DOUBLE), TRY_CAST(f[31] AS DOUBLE), TRY_CAST(f[32] AS DOUBLE), TRY_CAST(f[33] AS DOUBLE), TRY_CAST(f[34] AS DOUBLE), TRY_CAST(f[35] AS DOUBLE), TRY_CAST(f[36] AS DOUBLE), TRY_CAST(f[37] AS DOUBLE), TRY_CAST(f[38] AS DOUBLE), TRY_CAST(f[39] AS DOUBLE), TRY_CAST(f[40] AS DOUBLE), TRY_CAST(f[41] AS DOUBLE)] AS features
  FROM split WHERE len(f) = 42
),
train AS (SELECT * FROM recs WHERE source = 'train')
