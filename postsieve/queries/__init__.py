"""Built-in queries that run the batch jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds a store's tables and the landed input as ``<table>.parquet``. It is never modified: a job that
writes uses its own store in the shared folder, and no job calls the suppression service. The ``*_sql`` modules
define the equivalent DuckDB SQL, which the tests use as the reference.
"""
