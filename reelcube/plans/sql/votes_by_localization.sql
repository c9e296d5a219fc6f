SELECT CASE WHEN p.localized_count = 0 THEN 'Not Localized'
            WHEN p.localized_count = 1 THEN 'Localized (1 region)'
            ELSE 'Highly Localized (2+ regions)' END AS localization_level,
       avg(CAST(t.num_votes AS DOUBLE)) AS avg_votes,
       count(*) AS film_count
FROM per_title p JOIN titles t ON t.tconst = p.tconst
WHERE t.num_votes > 0
GROUP BY 1
ORDER BY avg_votes DESC
