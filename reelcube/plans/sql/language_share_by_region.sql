, pairs AS (
  SELECT region_code, language_code, count(*) AS localized_count FROM loc GROUP BY 1, 2
)
SELECT region_code, language_code, localized_count,
       localized_count / sum(localized_count) OVER (PARTITION BY region_code) AS share
FROM pairs
