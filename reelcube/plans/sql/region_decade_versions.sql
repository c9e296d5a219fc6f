SELECT region_code,
       CAST(CASE WHEN year >= 0 THEN year // 10 * 10 ELSE -1 END AS INTEGER) AS decade,
       count(*) AS localized_count,
       count(DISTINCT tconst) AS titles
FROM loc GROUP BY 1, 2
