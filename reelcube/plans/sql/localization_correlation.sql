, rated AS (
  SELECT CAST(localization_count AS DOUBLE) AS x, CAST(num_votes AS DOUBLE) AS v,
         CAST(average_rating AS DOUBLE) AS r
  FROM titles WHERE num_votes IS NOT NULL AND average_rating IS NOT NULL
)
SELECT CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(v) > 0
            THEN covar_pop(x, v) / (stddev_pop(x) * stddev_pop(v)) END AS corr_votes,
       CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(r) > 0
            THEN covar_pop(x, r) / (stddev_pop(x) * stddev_pop(r)) END AS corr_rating
FROM rated
