-- Weekday calendar between each series' first and last weekday observation.
WITH s AS (
  SELECT * REPLACE (CASE WHEN isnan(value) THEN NULL ELSE value END AS value) FROM store_points
), d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY expression, real_date
                                 ORDER BY stored_at DESC, value DESC NULLS LAST,
                                 cid DESC NULLS LAST, xcat DESC NULLS LAST,
                                 ticker DESC NULLS LAST, metric DESC NULLS LAST) AS rn FROM s
  ) WHERE rn = 1 AND dayofweek(real_date) NOT IN (0, 6)
), b AS (
  SELECT expression, min(real_date) AS lo, max(real_date) AS hi FROM d GROUP BY expression
), g AS (
  SELECT expression, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS real_date FROM b
)
SELECT g.expression, g.real_date, d.value
FROM g LEFT JOIN d ON g.expression = d.expression AND g.real_date = d.real_date
WHERE dayofweek(g.real_date) NOT IN (0, 6)
