"""Partitioned score tables that let readers load a single date or partner without a full scan."""

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, StructField, StructType

from lapsewise.frames import aggregate, assign, empty_table, lookup_side
from lapsewise.functions.sql import literal
from lapsewise.schemas import DATE, STRING, find_date_column
from lapsewise.sources.files import FileSystem, read_json, write_json
from lapsewise.sources.tables import write_parquet
from lapsewise.workspace import materialize, shuffle_partitions

PARTITION_SCHEMA = StructType(
    [StructField("date", DATE), StructField("partner", STRING)]
)
ROWS_PER_FILE = 4_000_000

# Records the `account_id` type when it is not bigint, so readers need not open another partner's files to infer it.
_ID_TYPE_FILE = "_account_id_type.json"
_DATE_PARTITION_PATTERN = re.compile(r"(?:score_)?date=(\d{4}-\d{2}-\d{2})")


def repartition_for_write(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition so that small output partitions get one file and large ones are split across tasks."""
    num_partitions = shuffle_partitions(rows.sparkSession)
    if rows.isStreaming:
        # A stream cannot be counted up front, so use range partitioning, which samples each micro-batch.
        return rows.repartitionByRange(num_partitions, *partition_columns, "account_id")
    file_counts = aggregate(
        rows, partition_columns, f"ceil(count(*) / {ROWS_PER_FILE}) AS _files"
    )
    joined_df = rows.join(
        lookup_side(file_counts.filter("_files > 1")), list(partition_columns), "left"
    )
    # Include the Spark partition id in the salt, since nothing else distinguishes duplicate rows.
    salt = expr("coalesce(pmod(xxhash64(spark_partition_id(), account_id), _files), 0)")
    return (
        joined_df.withColumn("_file", salt)
        .repartition(num_partitions, *partition_columns, "_file")
        .select(rows.columns)
    )


def with_partition_columns(
    scores_df: DataFrame,
    date_column: str,
    partition_columns: Sequence[str] = ("date", "partner"),
) -> DataFrame:
    """Add the `date` and `partner` partition columns.

    They are copies, so the data files keep the exact values, which directory names cannot always represent.
    """
    source_columns = {"date": date_column, "partner": "partner_id"}
    return assign(scores_df, {name: source_columns[name] for name in partition_columns})


def publish_date_partitions(
    scores_df: DataFrame,
    path: str,
    date_column: str,
    dates: Sequence[dt.date] = (),
    by_partner: bool = True,
) -> None:
    """Write Snappy Parquet under `date=.../partner=...`, overwriting only the dates present in `scores_df`.

    Each date partition is swapped in whole, so republishing neither duplicates rows nor leaves stale
    partner partitions behind. Partitions listed in `dates` are overwritten even if they now have no rows.
    """
    partition_columns = PARTITION_SCHEMA.names if by_partner else ["date"]
    spark = scores_df.sparkSession
    id_type = dict(scores_df.dtypes)["account_id"]
    if id_type != "bigint" and not FileSystem(spark, path).exists(
        f"{path}/{_ID_TYPE_FILE}"
    ):
        write_json(spark, f"{path}/{_ID_TYPE_FILE}", id_type)
    overwrite_date_partitions(
        with_partition_columns(scores_df, date_column, partition_columns),
        path,
        partition_columns,
        dates,
    )


def overwrite_date_partitions(
    rows: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    dates: Sequence[dt.date] = (),
) -> None:
    """Overwrite the partitions for `dates` and for any date in `rows`. The first partition column must be a date."""
    fs = FileSystem(rows.sparkSession, path)
    prefix = f"{partition_columns[0]}="
    with fs.staging(path) as staging_dir:
        repartitioned_df = repartition_for_write(materialize(rows), *partition_columns)
        repartitioned_df.write.partitionBy(*partition_columns).parquet(
            staging_dir, compression="snappy"
        )
        written_partitions = {
            name for name in fs.names(staging_dir) if name.startswith(prefix)
        }
        for name in sorted(written_partitions):
            fs.put_in_place(f"{staging_dir}/{name}", f"{path}/{name}")
    for name in {f"{prefix}{day}" for day in dates} - written_partitions:
        fs.set_aside(f"{path}/{name}")


def read_published(
    spark: SparkSession,
    path: str,
    schema: StructType,
    day: dt.date | None = None,
    partner: str | None = None,
) -> DataFrame:
    """Read published scores, keeping the stored `account_id` type. `day` and `partner` prune partitions."""
    partition_paths = [
        f"{path}/{name}"
        for partition_date, name in list_date_partitions(spark, path).items()
        if day in (None, partition_date)
    ]
    if not partition_paths:
        return empty_table(spark, schema)
    if FileSystem(spark, path).exists(id_type_path := f"{path}/{_ID_TYPE_FILE}"):
        id_field = StructField(
            "account_id", DataType.fromDDL(read_json(spark, id_type_path))
        )
        schema = StructType(
            [id_field if field.name == id_field.name else field for field in schema]
        )
    reader = spark.read.schema(StructType([*schema, *PARTITION_SCHEMA]))
    rows = (
        reader.parquet(path)
        if day is None
        else reader.option("basePath", path).parquet(partition_paths[0])
    )
    if partner is not None:
        rows = rows.filter(f"partner = {literal(partner)}")
    return rows.drop(*PARTITION_SCHEMA.names)


def with_score_date(predictions: DataFrame) -> DataFrame:
    """Ensure a `score_date` column exists. Spark can prune partitions and row groups by date, but not by `score_ts`."""
    return assign(
        predictions,
        {"score_date": find_date_column(predictions) or "CAST(score_ts AS DATE)"},
    )


def write_partitioned_by_date(predictions: DataFrame, path: str) -> DataFrame:
    """Write all predictions unchanged, partitioned by `score_date`."""
    return write_parquet(
        repartition_for_write(with_score_date(predictions), "score_date"),
        path,
        ["score_date"],
    )


def list_date_partitions(spark: SparkSession, path: str) -> dict[dt.date, str]:
    """Map each date to its `date=` or `score_date=` partition directory. Raise `ValueError` for any other layout."""
    matches = {
        name: _DATE_PARTITION_PATTERN.fullmatch(name)
        for name in FileSystem(spark, path).names(path)
        if name[0] not in "._"
    }
    if unexpected_entries := [name for name, match in matches.items() if not match]:
        raise ValueError(
            f"{path} is not laid out in folders by date: it holds {unexpected_entries[0]}"
        )
    return {dt.date.fromisoformat(match[1]): name for name, match in matches.items()}


def archive_partitions_before(
    spark: SparkSession,
    source: str,
    target: str,
    cutoff: dt.date,
    run_date: dt.date | None = None,
) -> list[dt.date]:
    """Move partitions older than `cutoff` to another store on the same file system and return their dates.

    Each partition moves with one rename, so it is always complete in exactly one store and no data is
    rewritten. Late-arriving files for an archived date are merged in one at a time; their names are unique.
    If `run_date` is given, a manifest is written to the target first, for use by `read_archive_dates`.
    """
    fs = FileSystem(spark, source)
    manifest_path = f"{target}/_moves/{run_date}.json"
    expired_partitions = {
        day: name
        for day, name in list_date_partitions(spark, source).items()
        if day < cutoff
    }
    if run_date and expired_partitions:
        recorded_dates = (
            read_json(spark, manifest_path) if fs.exists(manifest_path) else []
        )
        write_json(
            spark,
            manifest_path,
            sorted({*recorded_dates, *map(str, expired_partitions)}),
        )

    def move_recursively(source_path: str, target_path: str) -> None:
        if not fs.exists(target_path) or fs.is_file(source_path):
            fs.move(source_path, target_path)
            return
        for name in fs.names(source_path):
            move_recursively(f"{source_path}/{name}", f"{target_path}/{name}")

    for name in expired_partitions.values():
        move_recursively(f"{source}/{name}", f"{target}/{name}")
        fs.set_aside(f"{source}/{name}")
    return list(expired_partitions)


def read_archive_dates(spark: SparkSession, archive: str) -> dict[dt.date, dt.date]:
    """Map each partition date in `archive` to the date of the run that archived it."""
    return {
        dt.date.fromisoformat(day): dt.date.fromisoformat(name.removesuffix(".json"))
        for name in FileSystem(spark, archive).names(f"{archive}/_moves")
        if name.endswith(".json")
        for day in read_json(spark, f"{archive}/_moves/{name}")
    }
