-- feed
, bad AS (
  SELECT file_path, is_bad FROM basics_recs
  UNION ALL SELECT file_path, is_bad FROM akas_recs
  UNION ALL SELECT file_path, is_bad FROM ratings_recs
), files AS (
  SELECT file_path, min(source) AS source FROM feed_lines GROUP BY file_path
), counts AS (
  SELECT file_path, count(*) AS data_lines, count(*) FILTER (WHERE is_bad) AS bad_lines
  FROM bad GROUP BY file_path
)
SELECT f.file_path, f.source,
       COALESCE(c.data_lines, 0) AS data_lines,
       COALESCE(c.bad_lines, 0) AS bad_lines,
       COALESCE(c.bad_lines, 0) = 0 AS loaded,
       CASE WHEN COALESCE(c.bad_lines, 0) = 0 THEN COALESCE(c.data_lines, 0) ELSE 0 END AS rows_loaded
FROM files f LEFT JOIN counts c ON c.file_path = f.file_path
