SELECT num_regions,
       count(*) AS movies,
       count(*) FILTER (WHERE average_rating IS NOT NULL) AS rated_movies,
       avg(CAST(num_votes AS DOUBLE)) FILTER (WHERE average_rating IS NOT NULL) AS avg_votes,
       avg(CAST(average_rating AS DOUBLE)) AS avg_rating
FROM titles GROUP BY num_regions
