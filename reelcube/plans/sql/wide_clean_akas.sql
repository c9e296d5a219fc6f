SELECT titleId, region, language, isOriginalTitle FROM movie_akas
