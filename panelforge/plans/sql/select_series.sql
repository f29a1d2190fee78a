-- Deduplicated store rows of the expressions of the first logged request.
WITH s AS (
  SELECT * REPLACE (CASE WHEN isnan(value) THEN NULL ELSE value END AS value) FROM store_points
), d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY expression, real_date
                                 ORDER BY stored_at DESC, value DESC NULLS LAST,
                                 cid DESC NULLS LAST, xcat DESC NULLS LAST,
                                 ticker DESC NULLS LAST, metric DESC NULLS LAST) AS rn FROM s
  ) WHERE rn = 1
), r AS (
  SELECT request_id FROM series_requests ORDER BY requested_at, request_id LIMIT 1
)
SELECT expression, real_date, value FROM d
WHERE expression IN (SELECT expression FROM series_requests WHERE request_id IN (SELECT request_id FROM r))
