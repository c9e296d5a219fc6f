, pts AS (
  SELECT ln(1 + CAST(localization_count AS DOUBLE)) AS x, ln(1 + CAST(num_votes AS DOUBLE)) AS y
  FROM titles WHERE num_votes IS NOT NULL
), m AS (
  SELECT count(*) AS n, covar_pop(x, y) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy,
         avg(x) AS mx, avg(y) AS my
  FROM pts
)
SELECT n,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r_squared
FROM m
