-- Deduplicated store rows from 2020-01-25 to 2023-02-05 inclusive.
WITH s AS (
  SELECT * REPLACE (CASE WHEN isnan(value) THEN NULL ELSE value END AS value) FROM store_points
), d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY expression, real_date
                                 ORDER BY stored_at DESC, value DESC NULLS LAST,
                                 cid DESC NULLS LAST, xcat DESC NULLS LAST,
                                 ticker DESC NULLS LAST, metric DESC NULLS LAST) AS rn FROM s
  ) WHERE rn = 1
)
SELECT expression, real_date, value FROM d
WHERE real_date BETWEEN DATE '2020-01-25' AND DATE '2023-02-05'
