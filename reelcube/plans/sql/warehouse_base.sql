-- Shared definitions of the warehouse over the raw tables, written for DuckDB.
-- Each report file continues this WITH list: it starts either with a comma and
-- more named subqueries, or with its final SELECT.
movies AS (
  SELECT * FROM title_basics WHERE titleType = 'movie'
),
kept AS (
  SELECT * FROM movies WHERE runtimeMinutes IS NULL OR runtimeMinutes >= 0
),
movie_akas AS (
  SELECT a.* FROM title_akas a WHERE a.titleId IN (SELECT tconst FROM movies)
),
stats AS (
  SELECT titleId AS tconst,
         count(*) AS localization_count,
         count(DISTINCT region) AS num_regions,
         count(DISTINCT language) AS num_languages
  FROM movie_akas GROUP BY titleId
),
titles AS (
  SELECT k.tconst,
         k.primaryTitle AS primary_title,
         k.titleType AS title_type,
         k.runtimeMinutes AS runtime_minutes,
         CAST(r.averageRating AS DECIMAL(3,1)) AS average_rating,
         r.numVotes AS num_votes,
         CAST(COALESCE(s.localization_count, 0) AS INTEGER) AS localization_count,
         CAST(COALESCE(s.num_regions, 0) AS INTEGER) AS num_regions,
         CAST(COALESCE(s.num_languages, 0) AS INTEGER) AS num_languages
  FROM kept k
  LEFT JOIN title_ratings r ON r.tconst = k.tconst
  LEFT JOIN stats s ON s.tconst = k.tconst
),
fact AS (
  SELECT a.titleId AS tconst,
         CASE WHEN a.region IS NULL OR a.region = '\N' THEN 'UNK' ELSE a.region END AS region_code,
         CASE WHEN a.language IS NULL OR a.language = '\N' THEN 'UNK' ELSE a.language END AS language_code,
         CAST(CASE WHEN k.startYear >= 0 THEN k.startYear ELSE -1 END AS INTEGER) AS year,
         COALESCE(a.isOriginalTitle, false) AS is_original_title,
         a.title AS title,
         k.primaryTitle AS primary_title
  FROM title_akas a JOIN kept k ON a.titleId = k.tconst
),
loc AS (
  SELECT * FROM fact WHERE NOT is_original_title
),
movie_genre_tokens AS (
  SELECT DISTINCT tconst, genre_name, runtimeMinutes
  FROM (
    SELECT tconst, runtimeMinutes, unnest(string_split(genres, ',')) AS genre_name
    FROM movies
    WHERE genres IS NOT NULL AND genres <> '\N' AND genres <> ''
  ) t
),
genres AS (
  SELECT tconst, genre_name FROM movie_genre_tokens
  WHERE runtimeMinutes IS NULL OR runtimeMinutes >= 0
),
per_title AS (
  SELECT tconst, count(*) AS total_versions,
         count(*) FILTER (WHERE NOT is_original_title) AS localized_count
  FROM fact GROUP BY tconst
)
