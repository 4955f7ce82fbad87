SELECT tag, count(*) AS tokens, (SELECT count(*) FROM tokens) AS total,
       count(*) / (SELECT count(*) FROM tokens) AS share
FROM tokens GROUP BY tag
