WITH classes AS (SELECT label AS c FROM lexicon_pairs UNION SELECT predicted FROM lexicon_pairs)
SELECT a.c AS label, b.c AS predicted,
       (SELECT count(*) FROM lexicon_pairs p WHERE p.label = a.c AND p.predicted = b.c) AS "count"
FROM classes a, classes b
