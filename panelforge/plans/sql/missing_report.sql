-- First 25 missing keys with the total and the number left out.
WITH m AS (
  SELECT DISTINCT expression FROM series_requests
  WHERE expression NOT IN (
    SELECT expression FROM store_points WHERE ticker IS NOT NULL
    UNION SELECT expression FROM registry WHERE ticker IS NOT NULL
  )
), n AS (SELECT count(*) AS n_missing FROM m)
SELECT expression, n_missing, greatest(n_missing - 25, 0) AS n_omitted
FROM (SELECT expression FROM m ORDER BY expression LIMIT 25), n
