"""Ready-made queries: each takes a session and a folder of input tables and returns a DataFrame.

The folder holds one Parquet file per table (``<folder>/<table>.parquet``); raw text logs are
stored one ``line`` per row.  Queries with a required side effect (a table, folder or relational
write) perform it before returning the result frame.
"""
