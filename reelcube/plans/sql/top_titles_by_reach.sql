, reach AS (
  SELECT tconst,
         count(DISTINCT region_code) FILTER (WHERE region_code <> 'UNK') AS known_regions,
         count(*) AS versions
  FROM fact GROUP BY tconst
)
SELECT t.tconst, t.primary_title,
       COALESCE(r.known_regions, 0) AS known_regions,
       COALESCE(r.versions, 0) AS versions,
       t.num_votes, t.average_rating
FROM titles t LEFT JOIN reach r ON r.tconst = t.tconst
ORDER BY known_regions DESC, t.tconst
LIMIT 100
