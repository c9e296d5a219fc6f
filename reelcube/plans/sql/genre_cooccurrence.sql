SELECT a.genre_name AS genre_a, b.genre_name AS genre_b,
       count(*) AS movies,
       CAST(COALESCE(sum(p.total_versions), 0) AS BIGINT) AS versions
FROM genres a
JOIN genres b ON a.tconst = b.tconst AND a.genre_name < b.genre_name
LEFT JOIN per_title p ON p.tconst = a.tconst
GROUP BY 1, 2
