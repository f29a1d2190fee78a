-- The wide panel without rows whose four metrics are all null.
WITH s AS (
  SELECT * REPLACE (CASE WHEN isnan(value) THEN NULL ELSE value END AS value) FROM store_points
), d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY expression, real_date
                                 ORDER BY stored_at DESC, value DESC NULLS LAST,
                                 cid DESC NULLS LAST, xcat DESC NULLS LAST,
                                 ticker DESC NULLS LAST, metric DESC NULLS LAST) AS rn FROM s
  ) WHERE rn = 1
), w AS (
  SELECT ticker, real_date,
         first(value ORDER BY expression = 'DB(MACRO,' || ticker || ',eop_lag)' DESC, value DESC NULLS LAST) FILTER (metric = 'eop_lag') AS eop_lag,
         first(value ORDER BY expression = 'DB(MACRO,' || ticker || ',grading)' DESC, value DESC NULLS LAST) FILTER (metric = 'grading') AS grading,
         first(value ORDER BY expression = 'DB(MACRO,' || ticker || ',mop_lag)' DESC, value DESC NULLS LAST) FILTER (metric = 'mop_lag') AS mop_lag,
         first(value ORDER BY expression = 'DB(MACRO,' || ticker || ',value)' DESC, value DESC NULLS LAST) FILTER (metric = 'value') AS value
  FROM d
  WHERE ticker IS NOT NULL AND metric IN ('eop_lag', 'grading', 'mop_lag', 'value')
  GROUP BY ticker, real_date
)
SELECT * FROM w WHERE coalesce(eop_lag, grading, mop_lag, value) IS NOT NULL
