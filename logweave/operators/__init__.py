"""The analytics jobs, as functions from DataFrames to DataFrames."""
