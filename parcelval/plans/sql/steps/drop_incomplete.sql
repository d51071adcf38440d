SELECT * FROM coerce_numeric WHERE COLUMNS(*) IS NOT NULL
