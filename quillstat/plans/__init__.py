"""Analysis jobs over the statistics tables: each function takes (spark, data_dir) and returns a DataFrame."""
