"""Queries that return the stored tables after a feed upsert, a label backfill or retention archiving."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lapsewise.frames import nans_to_nulls
from lapsewise.plans import maintenance
from lapsewise.queries import inputs
from lapsewise.schemas import ACTIVITY_SCHEMA, SEGMENT_KEY
from lapsewise.sources.tables import get_table_path
from lapsewise.workspace import concurrently, new_folder

ARCHIVE_RUN_DATE = dt.date(2024, 7, 1)


def _merge_feed(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    maintenance.import_activity(spark, inputs.get_activity_path(data_dir), table_path)
    return maintenance.merge_feed(
        spark, get_table_path(data_dir, "activity_feed"), table_path, new_folder(spark)
    )


def upsert_activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the raw activity table and return every row with its origin."""
    return nans_to_nulls(
        _merge_feed(spark, data_dir, new_folder(spark)).selectExpr(
            *ACTIVITY_SCHEMA.names, "origin"
        )
    )


def refresh_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh lifetimes from the feed and report which accounts churned, returned, or were added or removed."""
    activity_path = new_folder(spark)
    lifetimes_path = new_folder(spark)
    concurrently(
        spark,
        lambda: _merge_feed(spark, data_dir, activity_path),
        lambda: maintenance.import_lifetimes(
            spark, inputs.get_activity_path(data_dir), lifetimes_path
        ),
    )
    accounts_df = maintenance.refresh_lifetimes(
        spark, get_table_path(data_dir, "activity_feed"), activity_path, lifetimes_path
    )
    return accounts_df.select(
        "account_id",
        "transition",
        "last_month",
        "duration",
        "event",
        "quick_churn",
        "previous_quick_churn",
    )


def backfill_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing labels where the outcome is known and return the stored predictions."""
    table_path = new_folder(spark)
    maintenance.add_predictions(
        spark, get_table_path(data_dir, "predictions"), table_path
    )
    backfilled_df = maintenance.backfill_labels(
        spark, inputs.get_activity_path(data_dir), table_path, new_folder(spark)
    )
    return nans_to_nulls(
        backfilled_df.select(
            "account_id", *SEGMENT_KEY, "score_ts", "score", "label", "backfilled"
        )
    )


def archive_old_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the 18-month retention policy and return score counts per day and storage tier."""
    live_path = new_folder(spark)
    maintenance.store_scores_by_day(
        spark, get_table_path(data_dir, "predictions"), live_path
    )
    return maintenance.archive_old_scores(
        spark, live_path, new_folder(spark), ARCHIVE_RUN_DATE
    )
