-- First 25 missing manifest files with the totals.
WITH m AS (
  SELECT DISTINCT replace(file, '\', '/') AS file FROM manifest
  WHERE replace(file, '\', '/') NOT IN (SELECT path FROM file_listing)
), n AS (SELECT count(*) AS n_missing FROM m)
SELECT file, n_missing, greatest(n_missing - 25, 0) AS n_omitted
FROM (SELECT file FROM m ORDER BY file LIMIT 25), n
