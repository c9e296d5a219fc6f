SELECT tconst, genre_name FROM genres
