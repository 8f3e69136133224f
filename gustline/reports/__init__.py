"""Reports on validated readings. Each report takes DataFrames and returns a DataFrame."""
