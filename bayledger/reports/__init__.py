"""Reports over facts and zones. Each takes DataFrames and returns a DataFrame."""
