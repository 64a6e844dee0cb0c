"""Exact ranks, running totals and quantiles within groups of any size.

A window function sorts each group in a single task, and Spark's exact `percentile` holds all values in memory.
This module instead splits the sort order into ranges and ranks them in parallel, then adds the totals of the
preceding ranges (a much smaller table) as offsets. Range boundaries affect load balancing, never the result.

Rows with a null group key are excluded.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame

from lapsewise.frames import aggregate, with_known
from lapsewise.functions.numbers import is_finite
from lapsewise.functions.sql import CUMULATIVE_FRAME, FULL_PARTITION_FRAME, over
from lapsewise.workspace import materialize

RANGES_PER_PARTITION = 4
MAX_RANGES = 20_000

_PEER_FRAME = "RANGE BETWEEN CURRENT ROW AND CURRENT ROW"


def with_running_totals(
    counts: DataFrame,
    by: Sequence[str],
    value: str,
    weights: Sequence[str],
    ties: bool = False,
) -> DataFrame:
    """Add the per-group sums `w_below`, `w_upto` and `w_total` for each weight column `w`.

    These are the exclusive running total, inclusive running total and group total, ordered by `value`. `counts`
    must be pre-aggregated to one row per group and value or, with `ties`, to a bounded number of rows.
    """
    counts = materialize(with_known(counts, by))
    num_partitions = counts.rdd.getNumPartitions()
    if num_partitions <= 1:
        # Adaptive query execution left the counts in a single partition, so range bucketing is unnecessary.
        total_exprs = [
            f"sum({w}) {over(by, value, FULL_PARTITION_FRAME)} AS {w}_total"
            for w in weights
        ]
        return counts.coalesce(1).selectExpr(
            "*", *_local_total_exprs(by, value, weights, ties), *total_exprs
        )

    bucketed = _with_range_bucket(
        counts, value, min(RANGES_PER_PARTITION * num_partitions, MAX_RANGES)
    )
    range_keys = [*by, "_range"]
    offsets = aggregate(
        bucketed, range_keys, *(f"sum({w}) AS {w}" for w in weights)
    ).selectExpr(
        *range_keys,
        *(
            f"sum({w}) {over(by, '_range', CUMULATIVE_FRAME)} - {w} AS {w}_offset"
            for w in weights
        ),
        *(
            f"sum({w}) {over(by, '_range', FULL_PARTITION_FRAME)} AS {w}_total"
            for w in weights
        ),
    )
    return (
        bucketed.selectExpr("*", *_local_total_exprs(range_keys, value, weights, ties))
        .join(offsets, range_keys)
        .selectExpr(
            *counts.columns,
            *(
                f"{w}_{suffix} + {w}_offset AS {w}_{suffix}"
                for w in weights
                for suffix in ("below", "upto")
            ),
            *(f"{w}_total" for w in weights),
        )
    )


def _local_total_exprs(
    by: Sequence[str], value: str, weights: Sequence[str], ties: bool
) -> list[str]:
    expressions = []
    for w in weights:
        running_total = f"sum({w}) {over(by, value)}"
        peer_total = f"sum({w}) {over(by, value, _PEER_FRAME)}" if ties else w
        expressions += [
            f"{running_total} - {peer_total} AS {w}_below",
            f"{running_total} AS {w}_upto",
        ]
    return expressions


def _with_range_bucket(counts: DataFrame, value: str, num_ranges: int) -> DataFrame:
    """Bucket rows by global quantiles, so that each (group, range) pair holds only a small fraction of them."""
    boundaries = counts.approxQuantile(
        value, [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    # Adding 0 normalizes -0.0 to 0.0: SQL treats them as equal, but Bucketizer's binary search does not.
    keyed = counts.selectExpr("*", f"{value} + 0D AS _key")
    bucketed = Bucketizer(
        splits=splits, inputCol="_key", outputCol="_bucket"
    ).transform(keyed)
    return bucketed.selectExpr(*counts.columns, "CAST(_bucket AS INT) AS _range")


def with_row_numbers(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add `row_no`, the 1-based row number within each group sorted by `order`, and the group size `group_rows`."""
    sorted_df = materialize(
        with_known(df, by)
        .orderBy(*by, *order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        )
    )
    range_keys = [*by, "_range"]
    offsets = aggregate(
        sorted_df, range_keys, "count(*) AS _rows", "min(_place) AS _first"
    ).selectExpr(
        *range_keys,
        f"sum(_rows) {over(by, '_range', CUMULATIVE_FRAME)} - _rows - _first + 1 AS _shift",
        f"sum(_rows) {over(by, '_range', FULL_PARTITION_FRAME)} AS group_rows",
    )
    numbered = sorted_df.join(offsets, range_keys).selectExpr(
        "*", "_place + _shift AS row_no"
    )
    return numbered.select(*df.columns, "row_no", "group_rows")


def rank_values(df: DataFrame, by: Sequence[str], weight: str = "1") -> DataFrame:
    """Return each group's distinct finite `value`s with their count `n` and its running totals.

    `value_at_expr` and `quantile` build aggregate expressions over the result.
    """
    counts = aggregate(
        df.filter(is_finite("value")), [*by, "value"], f"sum({weight}) AS n"
    )
    return with_running_totals(counts, by, "value", ["n"])


def _as_fraction(share: float | Fraction) -> Fraction:
    """Convert to the intended rational number: 0.29 becomes 29/100, although its double is slightly smaller."""
    return Fraction(share).limit_denominator(10**9)


def floor_share_expr(count: str, share: float | Fraction) -> str:
    """Build a SQL expression for floor(count * share) using overflow-safe integer arithmetic."""
    p, q = _as_fraction(share).as_integer_ratio()
    return f"(({count}) DIV {q} * {p} + ({count}) % {q} * {p} DIV {q})"


def value_at_expr(position: str, value: str = "value") -> str:
    """Build an aggregate expression for the value at a 0-based position in ascending order."""
    return f"max(IF(n_below <= {position}, {value}, NULL))"


def quantile(
    probability: float | Fraction, value: str = "value", last_position: str = "n_total"
) -> str:
    """Build an aggregate expression that interpolates linearly at the exact position probability * (n - 1).

    Values beyond `last_position` are clamped to the value at that position, as they would be after capping.
    """
    p, q = _as_fraction(probability).as_integer_ratio()
    position = floor_share_expr("n_total - 1", probability)
    low = value_at_expr(f"least({position}, {last_position})", value)
    high = value_at_expr(f"least({position} + 1, {last_position})", value)
    return f"({low} + (max(n_total) - 1) % {q} * {p} % {q} / {q} * ({high} - {low}))"


def compute_exact_quantiles(
    df: DataFrame, by: Sequence[str], probabilities: Sequence[float | Fraction]
) -> DataFrame:
    """Return the count `n` and the exact `quantiles` array of each group's finite `value`s."""
    quantiles_expr = f"array({', '.join(map(quantile, probabilities))}) AS quantiles"
    return aggregate(
        rank_values(df, by), by, "coalesce(sum(n), 0) AS n", quantiles_expr
    )
