SELECT l.region_code AS region_name, g.genre_name, count(*) AS adaptation_count
FROM loc l JOIN genres g ON g.tconst = l.tconst
WHERE l.region_code IN ('US', 'JP', 'FR', 'BR', 'DE') AND g.genre_name <> 'Unknown'
GROUP BY 1, 2
ORDER BY region_name, adaptation_count DESC, genre_name
