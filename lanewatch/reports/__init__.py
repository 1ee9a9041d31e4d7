"""Read-only reports. Each takes its input tables as DataFrames and returns a DataFrame."""
