SELECT * FROM drop_incomplete WHERE $is_in_range
