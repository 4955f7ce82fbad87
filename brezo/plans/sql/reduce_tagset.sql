SELECT DISTINCT word, tag FROM tokens
WHERE (length(tag) = 1 OR (length(tag) = 2 AND left(tag, 1) NOT IN ('v', 'F'))) AND word <> '*0*'
