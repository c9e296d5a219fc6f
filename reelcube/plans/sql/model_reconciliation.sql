, movie_counts AS (
  SELECT titleId AS tconst, count(*) AS n,
         count(*) FILTER (WHERE isOriginalTitle = false) AS flag_false,
         count(*) FILTER (WHERE isOriginalTitle IS NOT TRUE) AS not_true
  FROM movie_akas GROUP BY titleId
)
SELECT m.tconst,
       t.tconst IS NOT NULL AS in_main,
       (m.startYear IS NOT NULL AND m.genres IS NOT NULL) AS in_wide,
       CAST(CASE WHEN t.tconst IS NOT NULL THEN COALESCE(p.n, 0) ELSE 0 END AS BIGINT) AS main_versions,
       CAST(CASE WHEN m.startYear IS NOT NULL AND m.genres IS NOT NULL THEN COALESCE(p.n, 0) ELSE 0 END AS BIGINT) AS wide_versions,
       t.localization_count AS main_localization,
       p.flag_false AS wide_localization,
       CAST(CASE WHEN t.tconst IS NOT NULL THEN COALESCE(p.not_true, 0) ELSE 0 END AS BIGINT) AS main_localized
FROM movies m
LEFT JOIN movie_counts p ON p.tconst = m.tconst
LEFT JOIN titles t ON t.tconst = m.tconst
