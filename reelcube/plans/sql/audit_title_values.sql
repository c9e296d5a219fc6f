, raw_v AS (
  SELECT titleId AS tconst, count(*) AS raw_versions,
         count(DISTINCT region) FILTER (WHERE region <> '\N') AS raw_regions
  FROM title_akas GROUP BY titleId
), joined AS (
  SELECT m.tconst,
         CAST(r.averageRating AS DECIMAL(3,1)) AS raw_rating,
         t.average_rating AS dim_rating,
         COALESCE(v.raw_versions, 0) AS raw_versions,
         CAST(t.localization_count AS BIGINT) AS dim_versions,
         COALESCE(v.raw_regions, 0) AS raw_regions,
         CAST(t.num_regions AS BIGINT) AS dim_regions,
         t.tconst IS NOT NULL AS in_dim
  FROM movies m
  LEFT JOIN title_ratings r ON r.tconst = m.tconst
  LEFT JOIN raw_v v ON v.tconst = m.tconst
  LEFT JOIN titles t ON t.tconst = m.tconst
)
SELECT tconst, raw_rating, dim_rating, raw_versions, dim_versions, raw_regions, dim_regions,
       in_dim AND raw_rating IS NOT DISTINCT FROM dim_rating
              AND raw_versions IS NOT DISTINCT FROM dim_versions
              AND raw_regions IS NOT DISTINCT FROM dim_regions AS passed
FROM joined
