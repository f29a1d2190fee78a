-- Requested keys the store does not hold.
SELECT DISTINCT expression FROM series_requests
WHERE expression NOT IN (
  SELECT expression FROM store_points WHERE ticker IS NOT NULL
  UNION SELECT expression FROM registry WHERE ticker IS NOT NULL
)
