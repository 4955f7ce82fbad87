(SELECT *, 'head' AS "end" FROM records ORDER BY topic, "partition", "offset" LIMIT 5)
UNION ALL
(SELECT *, 'tail' AS "end" FROM records ORDER BY topic DESC, "partition" DESC, "offset" DESC LIMIT 5)
