"""Jobs and reports: each function takes (spark, data_dir) and returns a DataFrame."""
