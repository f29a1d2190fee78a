-- Distinct problems of logged request rows.
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY request_id, expression) AS n FROM series_requests
)
SELECT DISTINCT request_id, expression, problem FROM (
  SELECT request_id, expression, 'unparsable' AS problem FROM r
    WHERE NOT regexp_matches(expression, '^DB\([^,()]+,[^,()]+,[^,()]+\)$')
  UNION ALL SELECT request_id, expression, 'repeated' FROM r WHERE n > 1
  UNION ALL SELECT request_id, expression, 'unknown_option' FROM r
    WHERE calendar NOT IN ('weekdays', 'all_days')
       OR frequency NOT IN ('day', 'week', 'month', 'quarter', 'year')
       OR conversion NOT IN ('last', 'first', 'mean', 'sum')
       OR nan_treatment NOT IN ('none', 'forward', 'backward', 'zero')
  UNION ALL SELECT request_id, expression, 'inverted_range' FROM r WHERE end_date < start_date
)
