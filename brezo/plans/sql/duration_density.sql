WITH v AS (SELECT CAST(duration AS DOUBLE) AS x FROM booking_events WHERE duration IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT CAST(p.point AS INTEGER) AS point, lo + (hi - lo) * p.point / 99.0 AS gx,
             n, sd * pow(n, -0.2) AS h
      FROM range(100) p(point), s WHERE n >= 2 AND sd > 0)
SELECT g.point, g.gx AS x,
       sum(exp(-0.5 * pow((g.gx - v.x) / g.h, 2))) / sqrt(2 * pi()) / (g.n * g.h) AS density
FROM g, v GROUP BY g.point, g.gx, g.n, g.h
