SELECT 'Unknown' AS genre_name
UNION
SELECT DISTINCT genre_name FROM movie_genre_tokens
