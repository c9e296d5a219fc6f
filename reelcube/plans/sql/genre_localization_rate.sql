SELECT g.genre_name,
       count(*) AS movies,
       CAST(COALESCE(sum(p.total_versions), 0) AS BIGINT) AS versions,
       CASE WHEN COALESCE(sum(p.total_versions), 0) > 0
            THEN CAST(sum(p.localized_count) AS DOUBLE) / sum(p.total_versions) END AS localized_share,
       avg(CAST(t.num_votes AS DOUBLE)) FILTER (WHERE t.average_rating IS NOT NULL) AS avg_votes,
       avg(CAST(t.average_rating AS DOUBLE)) AS avg_rating
FROM genres g
JOIN titles t ON t.tconst = g.tconst
LEFT JOIN per_title p ON p.tconst = g.tconst
GROUP BY g.genre_name
