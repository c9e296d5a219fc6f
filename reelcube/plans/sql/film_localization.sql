SELECT t.tconst, t.average_rating, t.num_votes, p.total_versions, p.localized_count
FROM per_title p JOIN titles t ON t.tconst = p.tconst
