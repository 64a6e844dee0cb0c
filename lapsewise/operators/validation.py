"""Validation of segment configs and input rows before training and scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lapsewise.frames import aggregate, lookup_side, nans_to_nulls, with_known
from lapsewise.functions.numbers import is_infinite
from lapsewise.functions.sql import over
from lapsewise.schemas import (
    AMOUNT_COLUMNS,
    NEW_PLAYERS_SCHEMA,
    SEGMENT_KEY,
    SEGMENT_CONFIG_SCHEMA,
    TARGET_COLUMN,
    conform_to_schema,
)
from lapsewise.workspace import materialize

SCORING_KEY = ("account_id", "batch_date")

_HAS_MISSING_KEY = "account_id IS NULL OR partner_id IS NULL OR partner_id = ''"
_HAS_INVALID_AMOUNT = " OR ".join(
    ["total_deposit < 0", "total_handle < 0", *map(is_infinite, AMOUNT_COLUMNS)]
)


def _status_expr(rules: Sequence[tuple[str, str]]) -> str:
    cases = " ".join(f"WHEN {condition} THEN '{status}'" for status, condition in rules)
    return f"CASE {cases} ELSE 'ok' END AS status"


def validate_player_rows(players: DataFrame) -> DataFrame:
    """Add a validation `status` using row-level checks only, so streaming DataFrames are also supported."""
    status_expr = _status_expr(
        [("missing_key", _HAS_MISSING_KEY), ("bad_amount", _HAS_INVALID_AMOUNT)]
    )
    return nans_to_nulls(conform_to_schema(players, NEW_PLAYERS_SCHEMA)).selectExpr(
        "*", status_expr
    )


def validate_scoring_rows(players: DataFrame) -> DataFrame:
    """Deduplicate the scoring input, adding each row's validation `status` and occurrence count `copies`.

    Distinct rows that share an account and batch date all conflict, so `ok` rows are unique on that key.
    """
    normalized = nans_to_nulls(conform_to_schema(players, NEW_PLAYERS_SCHEMA))
    deduplicated = materialize(
        aggregate(normalized, normalized.columns, "count(*) AS copies")
    )
    key_counts = aggregate(
        with_known(deduplicated, SCORING_KEY), SCORING_KEY, "count(*) AS rivals"
    )
    rules = [
        ("missing_key", _HAS_MISSING_KEY),
        ("conflict", "rivals > 1"),
        ("bad_amount", _HAS_INVALID_AMOUNT),
    ]
    joined = deduplicated.join(
        lookup_side(key_counts.filter("rivals > 1")), list(SCORING_KEY), "left"
    )
    return joined.selectExpr(*normalized.columns, _status_expr(rules), "copies")


def validate_configs(configs: DataFrame) -> DataFrame:
    """Deduplicate the master config table and add a validation `status`; each segment has at most one `ok` row."""
    fields = SEGMENT_CONFIG_SCHEMA.names
    rules = [
        (
            "missing_field",
            " OR ".join(f"coalesce(trim({name}), '') = ''" for name in fields),
        ),
        ("conflict", f"count(*) {over(SEGMENT_KEY)} > 1"),
        ("unknown_target", f"target_col != '{TARGET_COLUMN}'"),
    ]
    return configs.select(*fields).distinct().selectExpr("*", _status_expr(rules))


def get_valid_configs(configs: DataFrame) -> DataFrame:
    """Return the configs of the segments eligible for training and monitoring."""
    return validate_configs(configs).filter("status = 'ok'").drop("status")


def compute_config_coverage(configs: DataFrame, raw: DataFrame) -> DataFrame:
    """Return `validate_configs` output with raw row counts per segment, including active `unconfigured` segments."""
    activity_counts = aggregate(
        with_known(raw, SEGMENT_KEY), SEGMENT_KEY, "count(*) AS activity_rows"
    )
    joined = validate_configs(configs).join(activity_counts, list(SEGMENT_KEY), "full")
    return joined.selectExpr(
        *SEGMENT_CONFIG_SCHEMA.names,
        "coalesce(status, 'unconfigured') AS status",
        "coalesce(activity_rows, 0) AS activity_rows",
    )
