-- feed
SELECT file_path, line_no, snapshot_at, tconst, titleType, primaryTitle, originalTitle, isAdult,
       startYear, endYear, runtimeMinutes, genres
FROM basics_recs WHERE NOT is_bad
