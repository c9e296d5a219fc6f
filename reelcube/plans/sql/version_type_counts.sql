, tokens AS (
  SELECT unnest(CASE WHEN types IS NULL THEN [NULL::VARCHAR]
                     ELSE list_distinct(string_split(types, chr(2))) END) AS type_token,
         isOriginalTitle
  FROM movie_akas
)
SELECT type_token, count(*) AS versions,
       count(*) FILTER (WHERE isOriginalTitle IS NOT TRUE) AS localized
FROM tokens GROUP BY type_token
