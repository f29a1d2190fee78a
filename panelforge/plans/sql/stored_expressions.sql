-- Distinct keys of either table whose ticker is set.
SELECT DISTINCT expression FROM (
  SELECT expression, ticker FROM store_points UNION ALL SELECT expression, ticker FROM registry
) WHERE ticker IS NOT NULL
