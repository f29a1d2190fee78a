-- Registry keys next to DB(MACRO,ticker,metric).
SELECT expression, 'DB(MACRO,' || ticker || ',' || metric || ')' AS formatted FROM registry
