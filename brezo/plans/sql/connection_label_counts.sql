SELECT source, label, count(*) AS lines FROM recs GROUP BY ALL
