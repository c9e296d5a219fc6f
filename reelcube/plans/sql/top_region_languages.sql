SELECT region_code AS region_name, language_code AS language_name, count(*) AS localized_count
FROM loc
WHERE region_code <> 'UNK' AND language_code <> 'UNK'
GROUP BY 1, 2
ORDER BY localized_count DESC, region_name, language_name
LIMIT 20
