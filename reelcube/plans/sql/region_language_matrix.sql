SELECT region_code, language_code, count(*) AS localized_count
FROM loc GROUP BY 1, 2
