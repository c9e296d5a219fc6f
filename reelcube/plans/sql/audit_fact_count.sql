SELECT 'fact_film_version_rows' AS "check",
       (SELECT count(*) FROM movie_akas) AS expected,
       (SELECT count(*) FROM fact) AS actual,
       (SELECT count(*) FROM movie_akas) = (SELECT count(*) FROM fact) AS passed
