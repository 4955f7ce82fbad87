WITH cats AS (
  SELECT list_sort(list(DISTINCT protocol) FILTER (WHERE protocol IS NOT NULL)) AS p,
         list_sort(list(DISTINCT service) FILTER (WHERE service IS NOT NULL)) AS s,
         list_sort(list(DISTINCT flag) FILTER (WHERE flag IS NOT NULL)) AS f
  FROM train
)
SELECT r.line_no,
  [CASE WHEN r.protocol = c THEN 1.0 ELSE 0.0 END FOR c IN cats.p[2:]]::DOUBLE[] AS protocol_vec,
  [CASE WHEN r.service = c THEN 1.0 ELSE 0.0 END FOR c IN cats.s[2:]]::DOUBLE[] AS service_vec,
  [CASE WHEN r.flag = c THEN 1.0 ELSE 0.0 END FOR c IN cats.f[2:]]::DOUBLE[] AS flag_vec
FROM recs r, cats
