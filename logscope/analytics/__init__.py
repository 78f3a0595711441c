"""Analytics on typed logs. Each transformation takes DataFrames and returns a DataFrame."""
