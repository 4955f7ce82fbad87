WITH m AS (
  SELECT Id, regexp_extract_all(text, '[0-9]{2}[/-][0-9]{2}(?:[/-][0-9]{2,4})?') AS d FROM post_texts
)
SELECT Id, CAST(generate_subscripts(d, 1) AS INTEGER) AS match_no, unnest(d) AS date_text FROM m
