-- cid before the first underscore, xcat after it (null without one).
SELECT DISTINCT ticker,
       CASE WHEN strpos(ticker, '_') > 0 THEN substr(ticker, 1, strpos(ticker, '_') - 1) ELSE ticker END AS cid,
       CASE WHEN strpos(ticker, '_') > 0 THEN substr(ticker, strpos(ticker, '_') + 1) END AS xcat
FROM registry WHERE ticker IS NOT NULL
