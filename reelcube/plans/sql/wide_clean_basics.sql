SELECT tconst, primaryTitle, originalTitle, startYear, runtimeMinutes, genres
FROM movies WHERE startYear IS NOT NULL AND genres IS NOT NULL
