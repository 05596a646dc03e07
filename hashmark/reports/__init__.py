"""Reports on the feeds and the warehouse. Each takes DataFrames and returns a DataFrame."""
