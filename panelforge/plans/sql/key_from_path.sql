-- File name after the last slash and the name without a final .csv.
WITH p AS (SELECT file_path AS path FROM csv_lines UNION SELECT path FROM file_listing)
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name,
       regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.csv$', '') AS key
FROM p
