"""The monitoring metrics log: an append-only Parquet table with one single-row file per run."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from lapsewise.schemas import METRICS_LOG_SCHEMA
from lapsewise.sources.files import FileSystem


def log_exists(spark: SparkSession, path: str) -> bool:
    """Return whether any run has been logged at `path`."""
    return any(
        name.endswith(".parquet") for name in FileSystem(spark, path).names(path)
    )


def append_to_log(
    metrics_df: DataFrame, path: str, run_name: str | None = None
) -> None:
    """Append a run's metrics row, creating the log if needed. Idempotent when `run_name` is given.

    The file is staged and then moved into the table, so a failed run cannot corrupt existing rows.
    """
    fs = FileSystem(metrics_df.sparkSession, path)
    target = f"{path}/run-{run_name or uuid.uuid4().hex}.snappy.parquet"
    if fs.exists(target):
        return
    with fs.staging(path) as staging_dir:
        metrics_df.coalesce(1).write.parquet(staging_dir, compression="snappy")
        (part_file,) = [
            name for name in fs.names(staging_dir) if name.endswith(".parquet")
        ]
        fs.move(f"{staging_dir}/{part_file}", target)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the full log. Columns are resolved by name and are null in rows logged before they were added."""
    return spark.read.schema(METRICS_LOG_SCHEMA).parquet(path)
