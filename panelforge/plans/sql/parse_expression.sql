-- Parts of every distinct requested or registered key; nulls when the shape differs.
WITH k AS (SELECT expression FROM series_requests UNION SELECT expression FROM registry)
SELECT expression,
       nullif(regexp_extract(expression, '^DB\(([^,()]+),([^,()]+),([^,()]+)\)$', 1), '') AS group_name,
       nullif(regexp_extract(expression, '^DB\(([^,()]+),([^,()]+),([^,()]+)\)$', 2), '') AS ticker,
       nullif(regexp_extract(expression, '^DB\(([^,()]+),([^,()]+),([^,()]+)\)$', 3), '') AS metric
FROM k
