-- feed
, latest AS (
  SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres,
         snapshot_at AS updated_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY snapshot_at DESC, file_path DESC, line_no DESC) AS rn
    FROM basics_recs WHERE NOT is_bad
  ) WHERE rn = 1
)
SELECT *, CAST(NULL AS TIMESTAMP) AS updated_at
FROM title_basics WHERE tconst NOT IN (SELECT tconst FROM latest)
UNION ALL
SELECT * FROM latest
