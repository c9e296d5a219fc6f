SELECT titleId AS tconst, count(*) AS versions,
       count(*) FILTER (WHERE isOriginalTitle) AS original_versions,
       count(*) FILTER (WHERE isOriginalTitle IS NULL) AS null_flags
FROM movie_akas GROUP BY titleId
HAVING count(*) FILTER (WHERE isOriginalTitle) <> 1
