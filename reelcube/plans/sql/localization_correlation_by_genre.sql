, pts AS (
  SELECT g.genre_name,
         CASE WHEN t.num_votes IS NOT NULL AND t.average_rating IS NOT NULL THEN CAST(t.localization_count AS DOUBLE) END AS x,
         CASE WHEN t.num_votes IS NOT NULL AND t.average_rating IS NOT NULL THEN CAST(t.num_votes AS DOUBLE) END AS v,
         CASE WHEN t.num_votes IS NOT NULL AND t.average_rating IS NOT NULL THEN CAST(t.average_rating AS DOUBLE) END AS r
  FROM genres g JOIN titles t ON t.tconst = g.tconst
)
SELECT genre_name,
       count(x) AS n,
       CASE WHEN count(x) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(v) > 0
            THEN covar_pop(x, v) / (stddev_pop(x) * stddev_pop(v)) END AS corr_votes,
       CASE WHEN count(x) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(r) > 0
            THEN covar_pop(x, r) / (stddev_pop(x) * stddev_pop(r)) END AS corr_rating
FROM pts GROUP BY genre_name
