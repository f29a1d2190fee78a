-- Every store row as it is.
SELECT expression, real_date, value FROM store_points
