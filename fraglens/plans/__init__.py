"""The analyses, one function per result table, from DataFrames to a DataFrame."""
