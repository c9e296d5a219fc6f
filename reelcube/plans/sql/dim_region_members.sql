SELECT 'UNK' AS region_code
UNION
SELECT DISTINCT region FROM movie_akas WHERE region IS NOT NULL AND region <> '\N'
