, reach AS (
  SELECT tconst,
         count(*) AS versions,
         count(*) FILTER (WHERE NOT is_original_title) AS localized_versions,
         count(DISTINCT region_code) FILTER (WHERE region_code <> 'UNK') AS known_regions,
         count(DISTINCT language_code) FILTER (WHERE language_code <> 'UNK') AS known_languages,
         count(*) FILTER (WHERE is_original_title) AS original_versions
  FROM fact GROUP BY tconst
)
SELECT t.tconst, t.primary_title,
       COALESCE(r.versions, 0) AS versions,
       COALESCE(r.localized_versions, 0) AS localized_versions,
       COALESCE(r.known_regions, 0) AS known_regions,
       COALESCE(r.known_languages, 0) AS known_languages,
       COALESCE(r.original_versions, 0) AS original_versions
FROM titles t LEFT JOIN reach r ON r.tconst = t.tconst
