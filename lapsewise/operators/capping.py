"""Winsorisation: cap extreme amounts at exact order statistics so that a few outliers do not dominate."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from lapsewise.frames import aggregate, assign, fill_steps, lookup_side, stacked
from lapsewise.functions.numbers import clamp, finite_or_null, nan_to_null
from lapsewise.functions.sql import literal, quoted
from lapsewise.operators.ranks import (
    quantile,
    rank_values,
    floor_share_expr,
    value_at_expr,
)
from lapsewise.schemas import CAPPED_AMOUNT_COLUMNS

UPPER_TAIL_FRACTION = 0.01

_PIVOT_ROWS, _PIVOT_MARGIN = 1_000, 4

Caps = Mapping[str, float | None]


def _cap_position(upper: float) -> str:
    return f"(n_total - {floor_share_expr('n_total', upper)} - 1)"


def cap_report(
    df: DataFrame,
    columns: Sequence[str] = CAPPED_AMOUNT_COLUMNS,
    upper: float = UPPER_TAIL_FRACTION,
) -> DataFrame:
    """Report each column's cap for the top `upper` fraction of values, and the effect of applying it."""
    position = _cap_position(upper)
    report = aggregate(
        rank_values(stacked(df, columns), ["column_name"]),
        ["column_name"],
        "sum(n) AS n",
        f"{value_at_expr(position)} AS cap",
        f"sum(IF(n_below > {position}, n, 0)) AS n_capped",
        "max(value) AS max_before",
        f"{quantile(0.99, last_position=position)} AS p99_after",
    )
    return fill_steps(
        report, [], "column_name", literal(columns), zero=["n", "n_capped"]
    )


def fit_caps(
    df: DataFrame,
    columns: Sequence[str] = CAPPED_AMOUNT_COLUMNS,
    upper: float = UPPER_TAIL_FRACTION,
) -> Caps:
    """Return each column's value at ascending rank n - floor(n * upper), or None if it has no values.

    Only the tail needs ranking, so values below a pivot are clamped to the pivot (Floyd and Rivest, 1975).
    A cap above its pivot is exact. Otherwise the pivot was too high, and all values are ranked as a fallback.
    """

    def compute_caps(input_df: DataFrame) -> Caps:
        return dict(
            zip(
                columns,
                _compute_winsor_limits(
                    input_df, columns, [], upper, lower=0.0
                ).collect()[0]["_highs"],
            )
        )

    pivots = _estimate_tail_pivots(df, columns, _PIVOT_MARGIN * upper)
    clamp_exprs = {
        name: clamp(finite_or_null(quoted(name)), low=literal(pivot))
        for name, pivot in pivots.items()
    }
    caps = compute_caps(assign(df, clamp_exprs))
    return (
        caps
        if all(caps[name] > pivot for name, pivot in pivots.items())
        else compute_caps(df)
    )


def _estimate_tail_pivots(
    df: DataFrame, columns: Sequence[str], tail_fraction: float
) -> dict[str, float]:
    """Estimate where the top `tail_fraction` of each column starts, using the first `_PIVOT_ROWS` rows."""
    pivots = {}
    for name, sample in zip(
        columns,
        zip(
            *df.selectExpr(*(f"double({quoted(c)})" for c in columns)).head(_PIVOT_ROWS)
        ),
    ):
        values = sorted(
            (value for value in sample if value is not None and math.isfinite(value)),
            reverse=True,
        )
        if 1 <= len(values) * tail_fraction < len(values):
            pivots[name] = values[int(len(values) * tail_fraction)]
    return pivots


def apply_caps(df: DataFrame, caps: Caps) -> DataFrame:
    """Clamp each column in `caps` to its upper limit."""
    return assign(
        df, {name: clamp(quoted(name), high=literal(cap)) for name, cap in caps.items()}
    )


def winsorize(
    df: DataFrame,
    columns: Sequence[str] = CAPPED_AMOUNT_COLUMNS,
    by: Sequence[str] = (),
    upper: float = UPPER_TAIL_FRACTION,
    lower: float = 0.0,
) -> DataFrame:
    """Clamp the top `upper` and bottom `lower` fraction of each column within each group.

    Limits are computed from finite values only, and nulls are preserved. The `capped` column flags rows
    that changed. Rows with a null group key are dropped. `df` is scanned twice.
    """
    limits = _compute_winsor_limits(df, columns, by, upper, lower)
    if by:
        with_limits = df.join(lookup_side(limits), list(by))
    else:
        with_limits = assign(
            df,
            {
                name: literal(values)
                for name, values in limits.collect()[0].asDict().items()
            },
        )
    original = {name: nan_to_null(quoted(name)) for name in columns}
    clamped = {
        name: clamp(original[name], f"_lows[{i}]", f"_highs[{i}]")
        for i, name in enumerate(columns)
    }
    is_capped = " OR ".join(
        f"NOT ({original[name]} <=> {clamped[name]})" for name in columns
    )
    return assign(with_limits, {**clamped, "capped": is_capped}).select(
        *map(quoted, df.columns), "capped"
    )


def _compute_winsor_limits(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], upper: float, lower: float
) -> DataFrame:
    """Return one row per group with the limit arrays `_lows` and `_highs`, in the order of `columns`."""
    if min(upper, lower) < 0 or upper + lower >= 1:
        raise ValueError(
            "The limits must not be negative, and must sum to less than 1."
        )

    def build_limits_expr(position: str) -> str:
        value_exprs = [
            f"IF(column_name = {literal(name)}, value, NULL)" for name in columns
        ]
        return f"array({', '.join(value_at_expr(position, value) for value in value_exprs)})"

    return aggregate(
        rank_values(stacked(df, columns, keep=by), [*by, "column_name"]),
        by,
        f"{build_limits_expr(floor_share_expr('n_total', lower))} AS _lows",
        f"{build_limits_expr(_cap_position(upper))} AS _highs",
    )
