-- Every distinct stored date as yyyy-MM-dd text.
SELECT DISTINCT real_date, strftime(real_date, '%Y-%m-%d') AS date_text FROM store_points
