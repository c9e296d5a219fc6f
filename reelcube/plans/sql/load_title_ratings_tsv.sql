-- feed
SELECT file_path, line_no, snapshot_at, tconst, averageRating, numVotes
FROM ratings_recs WHERE NOT is_bad
