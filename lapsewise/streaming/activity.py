"""Streaming jobs for player activity."""

from pyspark.sql import DataFrame

from lapsewise.frames import aggregate, summarize
from lapsewise.functions.dates import calendar_months
from lapsewise.functions.sql import typed_literal
from lapsewise.operators.cleaning import HAS_KEY, MOVED_MONEY
from lapsewise.operators.feed import get_latest_records, get_null_key_records
from lapsewise.operators.lifetimes import CHURN_INACTIVITY_MONTHS
from lapsewise.schemas import ACCOUNT_MONTH_KEY
from lapsewise.streaming.runtime import append_stream, upsert_stream
from lapsewise.workspace import concurrently

_SALT_BUCKETS = 256


def upsert_latest_records(feed_df: DataFrame, job_dir: str) -> DataFrame:
    """Upsert the latest record per account and month, and write records with a null key to `quarantine`."""
    # Streaming deduplication has no map-side combine, so a salted first pass keeps a hot key from skewing one task.
    salted_df = feed_df.selectExpr(
        "*", f"spark_partition_id() % {_SALT_BUCKETS} AS salt"
    ).dropDuplicates(["record_id", "salt"])
    latest_df = get_latest_records(salted_df.drop("salt").dropDuplicates(["record_id"]))
    table_df, _ = concurrently(
        feed_df.sparkSession,
        lambda: upsert_stream(latest_df, ACCOUNT_MONTH_KEY, job_dir),
        lambda: append_stream(get_null_key_records(feed_df), job_dir, "quarantine"),
    )
    return table_df


def upsert_active_months(activity_df: DataFrame, job_dir: str) -> DataFrame:
    """Upsert each account's sorted array of active `months`, and return the table with the global `latest_month`.

    A set of months is unaffected by duplicates and arrival order, and its size is bounded by the calendar.
    Values that depend on the latest month are derived at read time, so a new month does not rewrite every account.
    """
    months_expr = "sort_array(collect_set(activity_month)) AS months"
    accounts_df = aggregate(
        activity_df.filter(f"{HAS_KEY} AND {MOVED_MONEY}"), ["account_id"], months_expr
    )
    table_df = upsert_stream(accounts_df, ["account_id"], job_dir)
    latest_month = summarize(table_df, "max(array_max(months))")[0]
    return table_df.selectExpr(
        "*", f"{typed_literal(latest_month, 'DATE')} AS latest_month"
    )


def compute_account_inactivity(active_months_df: DataFrame) -> DataFrame:
    """Compute each account's activity range, months inactive and churn flag from `upsert_active_months` output."""
    months_inactive_expr = calendar_months("array_max(months)", "latest_month")
    return active_months_df.selectExpr(
        "account_id",
        "array_min(months) AS first_month",
        "array_max(months) AS last_month",
        "size(months) AS active_months",
        f"{months_inactive_expr} AS months_silent",
        f"int({months_inactive_expr} >= {CHURN_INACTIVITY_MONTHS}) AS churned",
    )


def compute_activity_spells(active_months_df: DataFrame) -> DataFrame:
    """Sessionize `upsert_active_months` output into one row per spell, splitting on gaps that count as churn."""
    gap_expr = calendar_months("get(months, i - 1)", "get(months, i)")
    boundaries_expr = f"filter(sequence(0, size(months)), i -> coalesce({gap_expr} > {CHURN_INACTIVITY_MONTHS}, true)) AS cuts"
    spells_expr = "transform(slice(cuts, 2, size(cuts)), (stop, n) -> slice(months, cuts[n] + 1, stop - cuts[n]))"
    return (
        active_months_df.selectExpr("*", boundaries_expr)
        .selectExpr(
            "account_id",
            "latest_month",
            f"posexplode({spells_expr}) AS (earlier_spells, spell)",
        )
        .selectExpr(
            "account_id",
            "array_min(spell) AS spell_start",
            "array_max(spell) AS spell_end",
            "size(spell) AS active_months",
            "earlier_spells > 0 AS is_return",
            f"{calendar_months('array_max(spell)', 'latest_month')} >= {CHURN_INACTIVITY_MONTHS} AS closed",
        )
    )
