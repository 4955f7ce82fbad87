WITH p AS (SELECT DISTINCT Id, Texto FROM posts)
SELECT Id,
  replace(replace(replace(Texto, '🇪🇸', ' :bandera_españa: '), '👍', ' :pulgar_arriba: '),
          '😀', ' :cara_sonriente: ') AS text,
  CAST(coalesce((length(Texto) - length(replace(Texto, '🇪🇸', ''))) / 2
       + length(replace(Texto, '🇪🇸', '')) - length(replace(replace(Texto, '🇪🇸', ''), '👍', ''))
       + length(replace(replace(Texto, '🇪🇸', ''), '👍', ''))
       - length(replace(replace(replace(Texto, '🇪🇸', ''), '👍', ''), '😀', '')), 0) AS INTEGER) AS replaced
FROM p
