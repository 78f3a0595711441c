"""Named queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

Where a query can be expressed in SQL, an adjacent NAME_SQL constant holds a DuckDB reference
implementation, written for clarity rather than scale. Tests check each query against its reference.
"""
