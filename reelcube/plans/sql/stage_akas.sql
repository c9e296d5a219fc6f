SELECT * FROM movie_akas
