SELECT -1 AS year, -1 AS decade
UNION
SELECT DISTINCT startYear, CAST(startYear // 10 * 10 AS INTEGER) FROM movies WHERE startYear >= 0
