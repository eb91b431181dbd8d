SELECT * FROM {{check_value_ranges}} WHERE column_name = 'rating'
