"""Row, key and table operators: each takes DataFrames and returns a DataFrame."""
