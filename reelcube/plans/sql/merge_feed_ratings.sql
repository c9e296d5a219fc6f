-- feed
, latest AS (
  SELECT tconst, averageRating, numVotes, snapshot_at AS updated_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY snapshot_at DESC, file_path DESC, line_no DESC) AS rn
    FROM ratings_recs WHERE NOT is_bad
  ) WHERE rn = 1
)
SELECT tconst, averageRating, numVotes, CAST(NULL AS TIMESTAMP) AS updated_at
FROM title_ratings WHERE tconst NOT IN (SELECT tconst FROM latest)
UNION ALL
SELECT tconst, averageRating, numVotes, updated_at FROM latest
