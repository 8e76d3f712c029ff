"""Jobs over the clan tables: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the tables as ``<name>.parquet``. Jobs with a DuckDB statement of their
result carry it as a ``*_SQL`` constant beside the code; tests compare the two.
"""
