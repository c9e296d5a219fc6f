SELECT CAST(CASE WHEN l.year >= 0 THEN l.year // 10 * 10 ELSE -1 END AS INTEGER) AS decade,
       g.genre_name,
       count(*) AS localized_versions,
       count(DISTINCT l.tconst) AS movies
FROM loc l JOIN genres g ON g.tconst = l.tconst
GROUP BY 1, 2
