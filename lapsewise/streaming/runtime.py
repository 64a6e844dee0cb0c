"""Sources and sinks shared by the streaming jobs."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lapsewise.schemas import conform_to_schema
from lapsewise.sources.files import FileSystem
from lapsewise.sources.keyed_table import KeyedTable

FILES_PER_BATCH = 1_000
REPLAY_BATCHES = 3


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files in `input_dir` as a stream, regardless of file age."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(input_dir)


def replay_as_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    job_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table in about `num_batches` micro-batches, or more if a batch would exceed `FILES_PER_BATCH`.

    Micro-batches consist of whole files, so a table with too few files is first copied into smaller ones. The
    copy is written once, under `job_dir`, so that a resumed job sees the same files it has already processed.
    """
    table_df = conform_to_schema(spark.read.parquet(path), schema)
    if len(table_df.inputFiles()) < max(num_batches, 2):
        fs = FileSystem(spark, job_dir)
        path = f"{job_dir}/replayed"
        if not fs.exists(path):
            with fs.staging(job_dir) as staging_path:
                table_df.write.option(
                    "maxRecordsPerFile", math.ceil(table_df.count() / num_batches)
                ).parquet(staging_path)
                fs.move(staging_path, path)
        table_df = spark.read.schema(schema).parquet(path)
    files_per_batch = min(
        math.ceil(len(table_df.inputFiles()) / num_batches), FILES_PER_BATCH
    )
    return read_file_stream(spark, path, schema, max(1, files_per_batch))


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Process all data available since the last checkpoint, then stop the query."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    aggregated_df: DataFrame, keys: Sequence[str], job_dir: str
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation in each micro-batch, and return the stored table.

    Rows hold full values rather than deltas, so reprocessing a micro-batch after a restart is idempotent.
    """
    table = KeyedTable(
        aggregated_df.sparkSession, f"{job_dir}/table", keys, aggregated_df.schema
    )
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    run_available_now(
        aggregated_df.sparkSession, writer, f"{job_dir}/checkpoints/table"
    )
    return table.read()


def append_stream(
    df: DataFrame, job_dir: str, table_name: str, partition_by: Sequence[str] = ()
) -> str:
    """Append rows exactly once to the Snappy Parquet table `table_name`, and return its path."""
    path = f"{job_dir}/{table_name}"
    writer = df.writeStream.format("parquet").options(path=path, compression="snappy")
    run_available_now(
        df.sparkSession,
        writer.partitionBy(*partition_by),
        f"{job_dir}/checkpoints/{table_name}",
    )
    return path
