-- Month-end (last available) values of the four default metrics per ticker.
WITH s AS (
  SELECT * REPLACE (CASE WHEN isnan(value) THEN NULL ELSE value END AS value) FROM store_points
), d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY expression, real_date
                                 ORDER BY stored_at DESC, value DESC NULLS LAST,
                                 cid DESC NULLS LAST, xcat DESC NULLS LAST,
                                 ticker DESC NULLS LAST, metric DESC NULLS LAST) AS rn FROM s
  ) WHERE rn = 1
), wd AS (
  SELECT * FROM d WHERE dayofweek(real_date) NOT IN (0, 6)
), b AS (
  SELECT expression, min(real_date) AS lo, max(real_date) AS hi FROM wd GROUP BY expression
), g AS (
  SELECT expression, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS real_date FROM b
), a AS (
  SELECT g.expression, g.real_date, wd.value
  FROM g LEFT JOIN wd ON g.expression = wd.expression AND g.real_date = wd.real_date
  WHERE dayofweek(g.real_date) NOT IN (0, 6)
), m AS (
  SELECT expression, CAST(date_trunc('month', real_date) AS DATE) AS real_date,
         arg_max(value, CASE WHEN value IS NOT NULL THEN real_date END) AS value
  FROM a GROUP BY 1, 2
), parts AS (
  SELECT DISTINCT expression, ticker, metric FROM d
)
SELECT p.ticker, m.real_date,
       first(m.value ORDER BY m.expression = 'DB(MACRO,' || p.ticker || ',eop_lag)' DESC, m.value DESC NULLS LAST) FILTER (p.metric = 'eop_lag') AS eop_lag,
       first(m.value ORDER BY m.expression = 'DB(MACRO,' || p.ticker || ',grading)' DESC, m.value DESC NULLS LAST) FILTER (p.metric = 'grading') AS grading,
       first(m.value ORDER BY m.expression = 'DB(MACRO,' || p.ticker || ',mop_lag)' DESC, m.value DESC NULLS LAST) FILTER (p.metric = 'mop_lag') AS mop_lag,
       first(m.value ORDER BY m.expression = 'DB(MACRO,' || p.ticker || ',value)' DESC, m.value DESC NULLS LAST) FILTER (p.metric = 'value') AS value
FROM m JOIN parts p ON m.expression = p.expression
WHERE p.ticker IS NOT NULL AND p.metric IN ('eop_lag', 'grading', 'mop_lag', 'value')
GROUP BY p.ticker, m.real_date
