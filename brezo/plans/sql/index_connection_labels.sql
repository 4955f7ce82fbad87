WITH codes AS (
  SELECT label, CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS INTEGER) AS code
  FROM train GROUP BY label
)
SELECT r.line_no, r.source, r.label,
       CAST(coalesce(c.code, (SELECT count(*) FROM codes)) AS INTEGER) AS label_index
FROM recs r LEFT JOIN codes c USING (label)
