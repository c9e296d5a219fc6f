SELECT CAST(l.year // 10 * 10 AS INTEGER) AS decade, g.genre_name, count(*) AS localized_films
FROM loc l JOIN genres g ON g.tconst = l.tconst
WHERE l.year >= 0 AND l.year // 10 * 10 BETWEEN 1980 AND 2020
  AND g.genre_name IN ('Drama', 'Comedy', 'Action', 'Animation', 'Sci-Fi')
GROUP BY 1, 2
ORDER BY decade, localized_films DESC, genre_name
