SELECT r.* FROM title_ratings r WHERE r.tconst IN (SELECT tconst FROM movies)
