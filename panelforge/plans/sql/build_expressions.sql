-- Registered tickers times the four default metrics.
SELECT t.ticker, m.metric, 'DB(MACRO,' || t.ticker || ',' || m.metric || ')' AS expression
FROM (SELECT DISTINCT ticker FROM registry WHERE ticker IS NOT NULL) t,
     (VALUES ('value'), ('grading'), ('eop_lag'), ('mop_lag')) m(metric)
