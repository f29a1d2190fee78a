-- Keys stored more than once; null counts as one distinct value.
WITH s AS (
  SELECT expression, real_date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM store_points
)
SELECT expression, real_date, count(*) AS n_rows,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_distinct,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1 AS conflicting
FROM s GROUP BY expression, real_date HAVING count(*) > 1
