"""Built-in queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet`` and is never modified. Queries that
write tables use a new warehouse in the cluster's shared checkpoint directory.

Each ``*_sql`` module defines the equivalent DuckDB SQL, which the tests compare against.
"""
