SELECT 'UNK' AS language_code
UNION
SELECT DISTINCT language FROM movie_akas WHERE language IS NOT NULL AND language <> '\N'
