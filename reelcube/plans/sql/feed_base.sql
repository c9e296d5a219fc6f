-- Delivered lines parsed by the rules of the delivery format, written for DuckDB.
-- Query files that start with '-- feed' continue this WITH list.
lines_split AS (
  SELECT file_path, line_no, source, timezone('UTC', snapshot_at) AS snapshot_at,
         timezone('UTC', received_at) AS received_at, line, string_split(line, chr(9)) AS f
  FROM feed_lines WHERE line_no <> 1
),
basics_text AS (
  SELECT file_path, line_no, snapshot_at, received_at, len(f) AS n_fields,
    CASE WHEN f[1] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[1], '\\'), lambda p: replace(replace(replace(replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13)), '\b', chr(8)), '\f', chr(12)), '\v', chr(11))), '\') END AS tconst,
    CASE WHEN f[2] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[2], '\\'), lambda p: replace(replace(replace(replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13)), '\b', chr(8)), '\f', chr(12)), '\v', chr(11))), '\') END AS titleType,
    CASE WHEN f[3] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[3], '\\'), lambda p: replace(replace(replace(replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13)), '\b', chr(8)), '\f', chr(12)), '\v', chr(11))), '\') END AS primaryTitle,
    CASE WHEN f[4] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[4], '\\'), lambda p: replace(replace(replace(replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13)), '\b', chr(8)), '\f', chr(12)), '\v', chr(11))), '\') END AS originalTitle,
    CASE WHEN f[5] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[5], '\\'), lambda p: replace(replace(replace(replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13)), '\b', chr(8)), '\f', chr(12)), '\v', chr(11))), '\') END AS isAdult,
    CASE WHEN f[6] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[6], '\\'), lambda p: replace(replace(replace(replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13)), '\b', chr(8)), '\f', chr(12)), '\v', chr(11))), '\') END AS startYear,
    CASE WHEN f[7] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[7], '\\'), lambda p: replace(replace(replace(replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13)), '\b', chr(8)), '\f', chr(12)), '\v', chr(11))), '\') END AS endYear,
    CASE WHEN f[8] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[8], '\\'), lambda p: replace(replace(replace(replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13)), '\b', chr(8)), '\f', chr(12)), '\v', chr(11))), '\') END AS runtimeMinutes,
    CASE WHEN f[9] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[9], '\\'), lambda p: replace(replace(replace(replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13)), '\b', chr(8)), '\f', chr(12)), '\v', chr(11))), '\') END AS genres
  FROM lines_split WHERE source = 'title.basics'
),
basics_recs AS (
  SELECT file_path, line_no, snapshot_at, received_at,
    tconst,
    titleType,
    primaryTitle,
    originalTitle,
    CASE WHEN lower(trim(isAdult)) IN ('1','t','true','y','yes','on') THEN true WHEN lower(trim(isAdult)) IN ('0','f','false','n','no','off') THEN false END AS isAdult,
    CASE WHEN regexp_full_match(startYear, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(startYear) AS INTEGER) END AS startYear,
    CASE WHEN regexp_full_match(endYear, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(endYear) AS INTEGER) END AS endYear,
    CASE WHEN regexp_full_match(runtimeMinutes, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(runtimeMinutes) AS INTEGER) END AS runtimeMinutes,
    genres,
    n_fields <> 9 OR (isAdult IS NOT NULL AND (CASE WHEN lower(trim(isAdult)) IN ('1','t','true','y','yes','on') THEN true WHEN lower(trim(isAdult)) IN ('0','f','false','n','no','off') THEN false END) IS NULL) OR (startYear IS NOT NULL AND (CASE WHEN regexp_full_match(startYear, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(startYear) AS INTEGER) END) IS NULL) OR (endYear IS NOT NULL AND (CASE WHEN regexp_full_match(endYear, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(endYear) AS INTEGER) END) IS NULL) OR (runtimeMinutes IS NOT NULL AND (CASE WHEN regexp_full_match(runtimeMinutes, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(runtimeMinutes) AS INTEGER) END) IS NULL) AS is_bad
  FROM basics_text
),
akas_text AS (
  SELECT file_path, line_no, snapshot_at, received_at, len(f) AS n_fields,
    CASE WHEN f[1] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[1], '\\'), lambda p: replace(replace(replace(replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13)), '\b', chr(8)), '\f', chr(12)), '\v', chr(11))), '\') END AS titleId,
    CASE WHEN f[2] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[2], '\\'), lambda p: replace(replace(replace(replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13)), '\b', chr(8)), '\f', chr(12)), '\v', chr(11))), '\') END AS ordering,
    CASE WHEN f[3] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[3], '\\'), lambda p: replace(replace(replace(replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13)), '\b', chr(8)), '\f', chr(12)), '\v', chr(11))), '\') END AS title,
    CASE WHEN f[4] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[4], '\\'), lambda p: replace(replace(replace(replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13)), '\b', chr(8)), '\f', chr(12)), '\v', chr(11))), '\') END AS region,
    CASE WHEN f[5] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[5], '\\'), lambda p: replace(replace(replace(replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13)), '\b', chr(8)), '\f', chr(12)), '\v', chr(11))), '\') END AS language,
    CASE WHEN f[6] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[6], '\\'), lambda p: replace(replace(replace(replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13)), '\b', chr(8)), '\f', chr(12)), '\v', chr(11))), '\') END AS types,
    CASE WHEN f[7] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[7], '\\'), lambda p: replace(replace(replace(replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13)), '\b', chr(8)), '\f', chr(12)), '\v', chr(11))), '\') END AS attributes,
    CASE WHEN f[8] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[8], '\\'), lambda p: replace(replace(replace(replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13)), '\b', chr(8)), '\f', chr(12)), '\v', chr(11))), '\') END AS isOriginalTitle
  FROM lines_split WHERE source = 'title.akas'
),
akas_recs AS (
  SELECT file_path, line_no, snapshot_at, received_at,
    titleId,
    CASE WHEN regexp_full_match(ordering, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(ordering) AS INTEGER) END AS ordering,
    title,
    region,
    language,
    types,
    attributes,
    CASE WHEN lower(trim(isOriginalTitle)) IN ('1','t','true','y','yes','on') THEN true WHEN lower(trim(isOriginalTitle)) IN ('0','f','false','n','no','off') THEN false END AS isOriginalTitle,
    n_fields <> 8 OR (ordering IS NOT NULL AND (CASE WHEN regexp_full_match(ordering, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(ordering) AS INTEGER) END) IS NULL) OR (isOriginalTitle IS NOT NULL AND (CASE WHEN lower(trim(isOriginalTitle)) IN ('1','t','true','y','yes','on') THEN true WHEN lower(trim(isOriginalTitle)) IN ('0','f','false','n','no','off') THEN false END) IS NULL) AS is_bad
  FROM akas_text
),
ratings_text AS (
  SELECT file_path, line_no, snapshot_at, received_at, len(f) AS n_fields,
    CASE WHEN f[1] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[1], '\\'), lambda p: replace(replace(replace(replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13)), '\b', chr(8)), '\f', chr(12)), '\v', chr(11))), '\') END AS tconst,
    CASE WHEN f[2] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[2], '\\'), lambda p: replace(replace(replace(replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13)), '\b', chr(8)), '\f', chr(12)), '\v', chr(11))), '\') END AS averageRating,
    CASE WHEN f[3] = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(f[3], '\\'), lambda p: replace(replace(replace(replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13)), '\b', chr(8)), '\f', chr(12)), '\v', chr(11))), '\') END AS numVotes
  FROM lines_split WHERE source = 'title.ratings'
),
ratings_recs AS (
  SELECT file_path, line_no, snapshot_at, received_at,
    tconst,
    CASE WHEN regexp_full_match(averageRating, '[0-9]+([.][0-9]+)?') THEN TRY_CAST(averageRating AS DECIMAL(38,18)) END AS averageRating,
    CASE WHEN regexp_full_match(numVotes, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(numVotes) AS INTEGER) END AS numVotes,
    n_fields <> 3 OR (averageRating IS NOT NULL AND (CASE WHEN regexp_full_match(averageRating, '[0-9]+([.][0-9]+)?') THEN TRY_CAST(averageRating AS DECIMAL(38,18)) END) IS NULL) OR (numVotes IS NOT NULL AND (CASE WHEN regexp_full_match(numVotes, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(numVotes) AS INTEGER) END) IS NULL) AS is_bad
  FROM ratings_text
)
