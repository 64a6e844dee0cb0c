"""Maintenance jobs for the activity, lifetime and prediction stores. All are safe to rerun after an interruption."""

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, StructField, StructType

from lapsewise.frames import aggregate, assign, empty_table
from lapsewise.operators import feed
from lapsewise.operators.labels import with_settled_labels
from lapsewise.plans.preparation import read_lifetimes
from lapsewise.plans.reports import write_report
from lapsewise.schemas import (
    ACCOUNT_MONTH_KEY,
    ACTIVITY_SCHEMA,
    ACTIVITY_FEED_SCHEMA,
    BIGINT,
    DATE,
    PREDICTIONS_SCHEMA,
    conform_to_schema,
)
from lapsewise.sources.keyed_table import KeyedTable
from lapsewise.sources.score_store import (
    archive_partitions_before,
    overwrite_date_partitions,
    write_partitioned_by_date,
    list_date_partitions,
    with_score_date,
)
from lapsewise.sources.tables import open_table, write_parquet
from lapsewise.workspace import concurrently, materialize

RETENTION_MONTHS = 18

_STORE_COLUMNS = {
    "backfilled": BooleanType(),
    "source_version": BIGINT,
    "score_date": DATE,
}


def open_activity_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the raw activity table that feed batches are upserted into."""
    return KeyedTable(spark, path, ACCOUNT_MONTH_KEY)


def open_lifetime_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of account lifetimes and labels."""
    return KeyedTable(spark, path, ["account_id"])


def read_stored_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a prediction store: the date-partitioned copy of the predictions that labels are backfilled into."""
    if list_date_partitions(spark, path):
        return spark.read.parquet(path)
    return empty_table(
        spark,
        StructType(
            [
                *PREDICTIONS_SCHEMA,
                *(StructField(*field) for field in _STORE_COLUMNS.items()),
            ]
        ),
    )


def import_activity(
    spark: SparkSession, activity_path: str, store_path: str
) -> DataFrame:
    """Initialize an activity store from a raw export, unless the store already exists."""
    store = open_activity_store(spark, store_path)
    store.create_if_absent(
        lambda: feed.to_activity_schema(
            open_table(spark, activity_path, ACTIVITY_SCHEMA)
        )
    )
    return store.read()


def import_lifetimes(
    spark: SparkSession, activity_path: str, store_path: str
) -> DataFrame:
    """Initialize a lifetime store from a raw export, unless the store already exists."""
    store = open_lifetime_store(spark, store_path)
    store.create_if_absent(lambda: read_lifetimes(spark, activity_path))
    return store.read()


def add_predictions(
    spark: SparkSession, predictions_path: str, store_path: str
) -> DataFrame:
    """Sync a prediction store with a predictions table by overwriting the changed date partitions.

    A partition is rewritten if the path, size or modification time of any of its source files has changed, so
    rescoring a date does not create duplicates. Its labels are restored by the next `backfill_labels` run.
    """
    version_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS source_version"
    versioned = spark.read.parquet(predictions_path).selectExpr(
        "*", "false AS backfilled", version_expr
    )
    source = with_score_date(conform_to_schema(versioned, PREDICTIONS_SCHEMA))

    def get_fingerprints(df: DataFrame) -> set[tuple]:
        return set(
            aggregate(
                df, ["score_date"], "bit_xor(DISTINCT source_version)", "count(*)"
            ).collect()
        )

    changed_dates = {
        day
        for day, *_ in get_fingerprints(source)
        ^ get_fingerprints(read_stored_predictions(spark, store_path))
    }
    if None in changed_dates:
        raise ValueError(f"Some predictions in {predictions_path} have no score_ts.")
    if changed_dates:
        overwrite_date_partitions(
            source.filter(col("score_date").isin(changed_dates)),
            store_path,
            ["score_date"],
            list(changed_dates),
        )
    return read_stored_predictions(spark, store_path)


def merge_feed(
    spark: SparkSession, feed_path: str, store_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert a feed batch into an activity store, quarantining records with a null account or month."""
    records = open_table(spark, feed_path, ACTIVITY_FEED_SCHEMA)
    store = open_activity_store(spark, store_path)
    concurrently(
        spark,
        lambda: store.upsert(feed.get_pending_upserts(store.read(), records)),
        lambda: write_parquet(feed.get_null_key_records(records), quarantine_path),
    )
    return store.read()


def refresh_lifetimes(
    spark: SparkSession,
    feed_path: str,
    activity_store_path: str,
    lifetime_store_path: str,
) -> DataFrame:
    """Update a lifetime store after `merge_feed`, and return every account's transition."""
    store = open_lifetime_store(spark, lifetime_store_path)
    previous = store.read()
    activity = open_activity_store(spark, activity_store_path).read()
    refreshed = feed.refreshed_lifetimes(
        previous, activity, open_table(spark, feed_path, ACTIVITY_FEED_SCHEMA)
    )
    transitions = materialize(feed.lifetime_transitions(previous, refreshed))
    store.upsert(transitions.filter("changed"), delete_where="transition = 'removed'")
    return transitions


def backfill_labels(
    spark: SparkSession, activity_path: str, store_path: str, output_dir: str
) -> DataFrame:
    """Backfill settled labels into a prediction store and report the row count; rewrites only affected partitions."""
    labelled = with_settled_labels(
        read_stored_predictions(spark, store_path), read_lifetimes(spark, activity_path)
    )
    filled_counts = dict(
        aggregate(labelled.filter("filled"), ["score_date"], "count(*)").collect()
    )
    if filled_counts:
        updated = assign(
            labelled.filter(col("score_date").isin(list(filled_counts))),
            {"backfilled": "backfilled OR filled"},
        )
        overwrite_date_partitions(updated.drop("filled"), store_path, ["score_date"])
    write_report(
        spark, output_dir, "backfill", {"rows_filled": sum(filled_counts.values())}
    )
    return read_stored_predictions(spark, store_path)


def store_scores_by_day(
    spark: SparkSession, predictions_path: str, live_path: str
) -> DataFrame:
    """Overwrite the live store with all predictions, partitioned by date."""
    return write_partitioned_by_date(
        open_table(spark, predictions_path, PREDICTIONS_SCHEMA), live_path
    )


def get_retention_cutoff(run_date: dt.date, months: int) -> dt.date:
    """Return the oldest date to retain in the live store: `months` calendar months before `run_date`."""
    year, month = divmod(run_date.year * 12 + run_date.month - 1 - months, 12)
    return dt.date(
        year, month + 1, min(run_date.day, calendar.monthrange(year, month + 1)[1])
    )


def archive_old_scores(
    spark: SparkSession,
    live_path: str,
    archive_path: str,
    run_date: dt.date,
    months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Archive partitions dated more than `months` before `run_date`, and return daily counts for both stores.

    The live store may be partitioned by `score_date=`, or by `date=` and `partner=` as scoring and publishing write it.
    """
    archive_partitions_before(
        spark, live_path, archive_path, get_retention_cutoff(run_date, months), run_date
    )

    def read_tier(tier: str, path: str) -> DataFrame:
        df = with_score_date(read_stored_predictions(spark, path))
        label_expr = "label" if "label" in df.columns else "CAST(NULL AS INT) AS label"
        return df.selectExpr(
            "score_date",
            f"'{tier}' AS tier",
            "string(account_id) AS account_id",
            label_expr,
        )

    return aggregate(
        read_tier("live", live_path).union(read_tier("archive", archive_path)),
        ["score_date", "tier"],
        "count(*) AS n_rows",
        "count(DISTINCT account_id) AS accounts",
        "count(label) AS labelled",
    )
