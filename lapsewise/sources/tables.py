"""Input table readers and Parquet, CSV and text writers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapsewise.schemas import TABLE_SCHEMAS, conform_to_schema
from lapsewise.sources.files import FileSystem
from lapsewise.sources.keyed_table import KeyedTable


def open_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a plain Parquet table or a `KeyedTable`, failing fast if it does not conform to `schema`."""
    keyed_table = KeyedTable.at(spark, path)
    return conform_to_schema(
        keyed_table.read() if keyed_table else spark.read.parquet(path), schema
    )


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a standard table in `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table from `data_dir` and validate it against its declared schema."""
    return open_table(
        spark, get_table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite `path` with Snappy Parquet and return a DataFrame that reads the written table."""
    spark = df.sparkSession
    with FileSystem(spark, path).replacing(path) as target:
        df.write.partitionBy(*partition_by).parquet(target, compression="snappy")
    return spark.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV files, including a header and preserving whitespace."""
    with FileSystem(df.sparkSession, path).replacing(path) as target:
        df.write.csv(
            target,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def write_lines(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite `path` with text files containing the values of the single non-partition column."""
    with FileSystem(df.sparkSession, path).replacing(path) as target:
        df.write.partitionBy(*partition_by).text(target)
