"""Parallel ingestion of uploaded XLSX workbooks. XLSX limits sheet size, so each file is parsed by a single task."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapsewise.functions.numbers import nan_to_null
from lapsewise.functions.sql import quoted
from lapsewise.schemas import ACCOUNT_MONTH_KEY, ACTIVITY_SCHEMA, WORKBOOKS_SCHEMA
from lapsewise.sources import xlsx
from lapsewise.sources.tables import open_table
from lapsewise.workspace import materialize

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_ROWS_PER_BATCH = 10_000
_CELLS_SCHEMA = "file_id bigint, row_no int, numbers array<string>, texts array<string>, reason string"

# Excel serial dates count days from 1899-12-30; the bounds correspond to years 1 and 9999.
_SERIAL_EPOCH = "DATE '1899-12-30'"
_FIRST_SERIAL = -693_593
_LAST_SERIAL = 2_958_465


class IngestResult(NamedTuple):
    """The typed sheet rows, and the `file_id` and `reason` of each rejected file."""

    rows: DataFrame
    rejected: DataFrame


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read uploaded files from a glob ending in `.xlsx` or from a Parquet table of file contents."""
    if not path.lower().endswith(".xlsx"):
        return open_table(spark, path, WORKBOOKS_SCHEMA)
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.selectExpr(
        "xxhash64(path) AS file_id", "path AS file_name", "content"
    )


def ingest(
    uploads_df: DataFrame,
    schema: StructType = ACTIVITY_SCHEMA,
    required_columns: Sequence[str] = ACCOUNT_MONTH_KEY,
) -> IngestResult:
    """Parse the first sheet of each upload into `schema`, matching headers by exact name.

    Missing columns, blank cells and values of the wrong type become null. A file is rejected entirely if
    it is corrupt, lacks a header in `required_columns` or has no data rows.
    """
    cells_df = materialize(
        _parse_uploads(
            uploads_df.select("file_id", "content"), schema.names, required_columns
        )
    )
    cast_exprs = [
        f"{_cast_cell_expr(column_index, field.dataType.simpleString())} AS {quoted(field.name)}"
        for column_index, field in enumerate(schema)
    ]
    return IngestResult(
        rows=cells_df.filter("reason IS NULL").selectExpr(
            "file_id", "row_no", *cast_exprs
        ),
        rejected=cells_df.filter("reason IS NOT NULL").select("file_id", "reason"),
    )


def get_rejected_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the files that `ingest` would reject, without materializing the cells of valid files."""
    cells_df = _parse_uploads(
        uploads_df.select("file_id", "content"),
        ACTIVITY_SCHEMA.names,
        ACCOUNT_MONTH_KEY,
    )
    return cells_df.filter("reason IS NOT NULL").select("file_id", "reason")


def _parse_uploads(
    uploads_df: DataFrame, columns: Sequence[str], required_columns: Sequence[str]
) -> DataFrame:
    def parse_workbook(file_id: int, content: bytes) -> list[tuple]:
        try:
            rows = xlsx.read_columns(content, columns, required_columns)
        except xlsx.InvalidWorkbookError as error:
            return [(file_id, None, None, None, str(error))]
        return [(file_id, row_no, *zip(*cells), None) for row_no, cells in rows] or [
            (file_id, None, None, None, "no data rows")
        ]

    def to_record_batch(records: list[tuple]) -> pa.RecordBatch:
        string_list = pa.list_(pa.string())
        field_types = dict(
            file_id=pa.int64(),
            row_no=pa.int32(),
            numbers=string_list,
            texts=string_list,
            reason=pa.string(),
        )
        return pa.record_batch(list(zip(*records)), schema=pa.schema(field_types))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for file_id, content in zip(*batch.columns):
                buffer += parse_workbook(file_id.as_py(), content.as_py())
                if len(buffer) >= _ROWS_PER_BATCH:
                    yield to_record_batch(buffer)
                    buffer = []
        if buffer:
            yield to_record_batch(buffer)

    # Parsing is expensive relative to file size, so repartition first if the input has too few partitions.
    parallelism = uploads_df.sparkSession.sparkContext.defaultParallelism
    if uploads_df.rdd.getNumPartitions() < parallelism:
        uploads_df = uploads_df.repartition(parallelism, "file_id")
    return uploads_df.mapInArrow(parse_partition, _CELLS_SCHEMA)


def _cast_cell_expr(column_index: int, dtype: str) -> str:
    text_expr = f"texts[{column_index}]"
    raw_number_expr = f"numbers[{column_index}]"
    double_expr = nan_to_null(f"try_cast({raw_number_expr} AS DOUBLE)")
    match dtype:
        case "string":
            return text_expr
        case "double":
            return double_expr
        case "int" | "bigint":
            decimal_expr = f"try_cast({raw_number_expr} AS DECIMAL(38, 18))"
            return f"IF({decimal_expr} = floor({decimal_expr}), try_cast({decimal_expr} AS {dtype}), NULL)"
        case "date":
            return f"""CASE
                WHEN {double_expr} >= {_FIRST_SERIAL} AND {double_expr} < {_LAST_SERIAL + 1}
                    THEN date_add({_SERIAL_EPOCH}, CAST(floor({double_expr}) AS INT))
                WHEN length({text_expr}) = 10 AND {text_expr} RLIKE '(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'
                    THEN try_cast({text_expr} AS DATE)
            END"""
    raise ValueError(f"Workbook columns cannot have the type {dtype}")
