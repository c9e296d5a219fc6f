-- standalone
WITH ids AS (
  SELECT titleId AS tconst FROM title_akas UNION SELECT tconst FROM title_ratings
)
SELECT i.tconst,
       (SELECT count(*) FROM title_akas a WHERE a.titleId = i.tconst) AS version_rows,
       EXISTS (SELECT 1 FROM title_ratings r WHERE r.tconst = i.tconst) AS has_rating
FROM ids i
WHERE i.tconst NOT IN (SELECT tconst FROM title_basics) AND i.tconst IS NOT NULL
