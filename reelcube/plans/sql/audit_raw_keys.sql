-- standalone
WITH b AS (SELECT tconst, count(*) AS n FROM title_basics GROUP BY tconst),
r AS (SELECT tconst, count(*) AS n FROM title_ratings GROUP BY tconst),
a AS (SELECT titleId, ordering, count(*) AS n FROM title_akas
      WHERE titleId IS NOT NULL AND ordering IS NOT NULL GROUP BY 1, 2),
checks AS (
  SELECT 'title_basics.tconst' AS "check", CAST(0 AS BIGINT) AS expected,
         CAST((SELECT count(*) FROM b WHERE tconst IS NOT NULL AND n > 1)
              + (SELECT COALESCE(sum(n), 0) FROM b WHERE tconst IS NULL) AS BIGINT) AS actual
  UNION ALL
  SELECT 'title_ratings.tconst', 0,
         CAST((SELECT count(*) FROM r WHERE tconst IS NOT NULL AND n > 1)
              + (SELECT COALESCE(sum(n), 0) FROM r WHERE tconst IS NULL) AS BIGINT)
  UNION ALL
  SELECT 'title_akas.titleId+ordering', 0, (SELECT count(*) FROM a WHERE n > 1)
)
SELECT "check", expected, actual, actual = expected AS passed FROM checks
