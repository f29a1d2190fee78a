-- One row per (expression, real_date): latest stored_at, then greatest value (null lowest).
WITH s AS (
  SELECT * REPLACE (CASE WHEN isnan(value) THEN NULL ELSE value END AS value) FROM store_points
)
SELECT expression, real_date, value, cid, xcat, ticker, metric, stored_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY expression, real_date
                               ORDER BY stored_at DESC, value DESC NULLS LAST,
                                 cid DESC NULLS LAST, xcat DESC NULLS LAST,
                                 ticker DESC NULLS LAST, metric DESC NULLS LAST) AS rn
  FROM s
) WHERE rn = 1
