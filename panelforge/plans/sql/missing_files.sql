-- Manifest entries (slashes normalized) whose file is not listed.
SELECT DISTINCT expression, replace(file, '\', '/') AS file FROM manifest
WHERE replace(file, '\', '/') NOT IN (SELECT path FROM file_listing)
