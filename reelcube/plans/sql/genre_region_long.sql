, hits AS (
  SELECT l.region_code, g.genre_name
  FROM loc l JOIN genres g ON g.tconst = l.tconst
  WHERE l.region_code <> 'UNK'
), r AS (SELECT DISTINCT region_code FROM hits),
gs AS (SELECT DISTINCT genre_name FROM hits WHERE genre_name <> 'Unknown'),
c AS (SELECT region_code, genre_name, count(*) AS n FROM hits GROUP BY 1, 2)
SELECT r.region_code, gs.genre_name, CAST(COALESCE(c.n, 0) AS BIGINT) AS adaptation_count
FROM r CROSS JOIN gs
LEFT JOIN c ON c.region_code = r.region_code AND c.genre_name = gs.genre_name
