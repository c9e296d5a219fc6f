SELECT titleId,
       count(*) FILTER (WHERE isOriginalTitle = false) AS localization_count,
       count(DISTINCT region) AS num_regions,
       count(DISTINCT language) AS num_languages
FROM movie_akas GROUP BY titleId
