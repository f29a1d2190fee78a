-- Per ticker of either table: path, date span, sorted metrics and keys.
WITH u AS (
  SELECT expression, ticker, xcat, metric, real_date FROM store_points
  UNION ALL
  SELECT expression, ticker, xcat, metric, NULL FROM registry
)
SELECT ticker,
       max(xcat) || '/' || ticker || '.csv' AS path,
       min(real_date) AS start_date, max(real_date) AS end_date,
       list_sort(list(DISTINCT metric)) AS metrics,
       len(list(DISTINCT metric)) + 1 AS n_cols,
       list_sort(list(DISTINCT expression)) AS expressions
FROM u WHERE ticker IS NOT NULL GROUP BY ticker
