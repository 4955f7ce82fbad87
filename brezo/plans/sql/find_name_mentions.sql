WITH m AS (
  SELECT Id, regexp_extract_all(
    text, '(?i)(^|[^\p{L}\p{N}_])((?:[#@]?ana[\p{L}\p{N}_]*\s+)?[#@]?usuario[\p{L}\p{N}_]*)', 2) AS found
  FROM post_texts
)
SELECT Id, CAST(generate_subscripts(found, 1) AS INTEGER) AS match_no, trim(unnest(found)) AS mention FROM m
