WITH v AS (SELECT CAST(duration AS DOUBLE) AS x FROM booking_events WHERE duration IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
c AS (SELECT least(CAST(floor((x - lo) / ((hi - lo) / 20)) AS INTEGER) + 1, 20) AS bin, count(*) AS n
      FROM v, b WHERE hi > lo GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * ((hi - lo) / 20) AS lower,
       lo + g.bin * ((hi - lo) / 20) AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS "count"
FROM range(1, 21) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
WHERE hi > lo
