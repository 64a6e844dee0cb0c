"""Predefined queries over a data directory that contains the standard tables as `<name>.parquet`.

Each function takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job first run its upstream
jobs, and write to a new directory under `spark.checkpoint.dir`; call the job in `plans` directly to choose the
paths. Each module has a matching `*_sql` module with reference implementations in DuckDB SQL for the tests.
"""
