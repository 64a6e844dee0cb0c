"""Incremental upserts of new, late-arriving and restated player-months, and the resulting lifetime changes."""

from pyspark.sql import DataFrame

from lapsewise.frames import aggregate, lookup_side, nans_to_nulls
from lapsewise.functions.sql import quote_columns
from lapsewise.operators.cleaning import HAS_KEY, tenured_rows
from lapsewise.operators.lifetimes import (
    SPAN_COLUMNS,
    compute_account_spans,
    add_churn_labels,
)
from lapsewise.schemas import ACCOUNT_MONTH_KEY, ACTIVITY_SCHEMA
from lapsewise.workspace import materialize

_RECORD_VERSION_EXPR = "struct(sent_at, record_id)"


def get_null_key_records(feed: DataFrame) -> DataFrame:
    """Return the records with a null account or month, which cannot be merged."""
    return feed.filter(f"NOT {HAS_KEY}")


def get_latest_records(feed: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per account and month, with the number of input rows as `versions`."""
    non_key_cols = quote_columns(
        name for name in feed.columns if name not in ACCOUNT_MONTH_KEY
    )
    latest = aggregate(
        nans_to_nulls(feed.filter(HAS_KEY)),
        ACCOUNT_MONTH_KEY,
        f"max_by(struct({non_key_cols}), {_RECORD_VERSION_EXPR}) AS newest",
        "count(*) AS versions",
    )
    return latest.selectExpr(*ACCOUNT_MONTH_KEY, "newest.*", "versions").selectExpr(
        *feed.columns, "versions"
    )


def to_activity_schema(export: DataFrame) -> DataFrame:
    """Conform an export to the stored table's schema, which includes row-level lineage columns."""
    return export.selectExpr(
        *ACTIVITY_SCHEMA.names,
        "'kept' AS origin",
        "CAST(NULL AS TIMESTAMP_NTZ) AS sent_at",
        "CAST(NULL AS BIGINT) AS record_id",
    )


def get_pending_upserts(target: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest feed records that are new or newer than the target's, marked `inserted` or `updated`.

    This makes the merge idempotent: replaying a batch, even after a later one, is a no-op.
    """
    keys = list(ACCOUNT_MONTH_KEY)
    latest = materialize(get_latest_records(feed))
    matched = target.join(lookup_side(latest.select(*keys)), keys, "left_semi")
    target_versions = aggregate(matched, keys, f"max({_RECORD_VERSION_EXPR}) AS held")
    return (
        latest.join(target_versions, keys, "left")
        .filter(f"held IS NULL OR {_RECORD_VERSION_EXPR} > held")
        .selectExpr(
            *ACTIVITY_SCHEMA.names,
            "IF(held IS NULL, 'inserted', 'updated') AS origin",
            "sent_at",
            "record_id",
        )
    )


def refreshed_lifetimes(
    previous_lifetimes: DataFrame, activity: DataFrame, feed: DataFrame
) -> DataFrame:
    """Incrementally update `previous_lifetimes` after `feed` has been merged into `activity`.

    Only the accounts in the feed are cleaned again, since every rule that affects a lifetime is scoped to one
    account. All accounts are relabelled, since the snapshot date may have changed.
    """
    affected_ids = lookup_side(feed.filter(HAS_KEY).select("account_id").distinct())
    affected_rows = activity.select(*ACTIVITY_SCHEMA.names).join(
        affected_ids, "account_id", "left_semi"
    )
    unchanged_spans = previous_lifetimes.select(*SPAN_COLUMNS).join(
        affected_ids, "account_id", "left_anti"
    )
    return add_churn_labels(
        materialize(
            unchanged_spans.unionByName(
                compute_account_spans(tenured_rows(affected_rows))
            )
        )
    )


def lifetime_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two lifetime tables, returning every account's `after` values, `transition` and `changed` flag."""
    values_struct = f"struct({quote_columns(name for name in after.columns if name != 'account_id')})"
    transition_expr = """CASE
        WHEN previous IS NULL THEN 'added'
        WHEN event IS NULL THEN 'removed'
        WHEN event > previous.event THEN 'churned'
        WHEN event < previous.event THEN 'returned'
        ELSE 'same'
    END AS transition"""
    joined = after.join(
        before.selectExpr("account_id", f"{values_struct} AS previous"),
        "account_id",
        "full",
    )
    return joined.selectExpr(
        *after.columns,
        transition_expr,
        "previous.quick_churn AS previous_quick_churn",
        f"NOT ({values_struct} <=> previous) AS changed",
    )
