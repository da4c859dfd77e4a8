"""Built-in analyses that run on a data folder.

Each takes ``(spark, data_dir)`` and returns a DataFrame. The folder contains the tables declared in
``shapegrid.sources.tables``, and intermediate outputs are written to the session's shared folder.
A constant ending in ``_SQL`` is the brute-force DuckDB reference query for the function of the same
name; the tests compare their results.
"""
