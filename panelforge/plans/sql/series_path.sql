-- Wide and per-expression relative paths of every registered series.
SELECT expression, xcat || '/' || ticker || '.csv' AS wide_file, expression || '.csv' AS flat_file FROM registry
