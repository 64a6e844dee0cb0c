"""Configuration of the standard training set, shared by the built-in queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, lit, row_number

from lapsewise.llm.mixing import plan_mix
from lapsewise.sources.tables import get_table_path

# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
# Size of the mix relative to the corpus. No source is repeated more than `MAX_EPOCHS` times.
MIX_SIZE_RATIO = 1.5
MAX_EPOCHS = 2
# Fills exactly two regions, so the next shard added starts a new region.
NUM_SHARDS = 24
ID_BYTES = 8


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a text table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def plan_standard_mix(sizes_df: DataFrame) -> DataFrame:
    """Build the standard mix plan from the output of `document_sizes`. A null source sorts last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    weights_df = sizes_df.select("source").distinct().withColumn("weight", weight)
    return plan_mix(
        sizes_df,
        weights_df,
        MIX_SIZE_RATIO * (sizes_df.agg(F.sum("size")).first()[0] or 0),
        MAX_EPOCHS,
    )
