-- standalone
WITH d AS (
  SELECT titleId, ordering, title, region, language, types, attributes, isOriginalTitle, count(*) AS n
  FROM title_akas GROUP BY ALL
)
SELECT titleId, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_rows
FROM d GROUP BY titleId HAVING sum(n) > count(*)
