"""Approximate aggregations using mergeable sketches. Each scans its input once and shuffles only the sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lapsewise.frames import aggregate, with_known
from lapsewise.functions.numbers import is_finite
from lapsewise.functions.sql import literal, over, quoted
from lapsewise.operators.accuracy import filter_valid_predictions
from lapsewise.operators.cleaning import HAS_KEY, MOVED_MONEY
from lapsewise.operators.lifetimes import CHURN_INACTIVITY_MONTHS
from lapsewise.schemas import AMOUNT_COLUMNS

# This accuracy bounds the quantile sketch's rank error at 0.05% of the rows.
QUANTILE_ACCURACY = 2_000
# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION_BITS = 14
AUC_QUANTILE_POINTS = 500


def estimate_amount_quantiles(
    df: DataFrame,
    by: Sequence[str] = ("partner_id",),
    columns: Sequence[str] = AMOUNT_COLUMNS,
    percentiles: Sequence[int] = (25, 50, 75, 99),
) -> DataFrame:
    """Return approximate percentiles and the exact count of the finite values per group and column."""
    probabilities = literal([percentile / 100 for percentile in percentiles])

    def sketch_expr(col_name: str) -> str:
        finite_value = (
            f"IF({is_finite(quoted(col_name))}, double({quoted(col_name)}), NULL)"
        )
        return f"""struct({literal(col_name)} AS column_name, count({finite_value}) AS n,
            percentile_approx({finite_value}, {probabilities}, {QUANTILE_ACCURACY}) AS estimates)"""

    return (
        aggregate(
            with_known(df, by),
            by,
            f"array({', '.join(map(sketch_expr, columns))}) AS sketches",
        )
        .selectExpr(*by, "inline(sketches)")
        .selectExpr(
            "*",
            f"inline(arrays_zip({literal(percentiles)}, estimates)) AS (pct, estimate)",
        )
        .select(*by, "column_name", "pct", "n", "estimate")
    )


def estimate_active_accounts(
    raw: DataFrame,
    by: Sequence[str] = ("partner_id",),
    window_months: int = CHURN_INACTIVITY_MONTHS,
) -> DataFrame:
    """Estimate each group's distinct players per active month and over the trailing `window_months` ending in it."""
    monthly = aggregate(
        with_known(raw, by).filter(f"{HAS_KEY} AND {MOVED_MONEY}"),
        [*by, "activity_month"],
        "count(*) AS n_rows",
        f"hll_sketch_agg(account_id, {HLL_PRECISION_BITS}) AS players",
    )
    exploded = monthly.selectExpr(
        "*", f"explode({literal(range(window_months))}) AS age"
    ).selectExpr(
        *by,
        "add_months(activity_month, age) AS activity_month",
        "IF(age = 0, n_rows, NULL) AS n_rows",
        "IF(age = 0, hll_sketch_estimate(players), NULL) AS month_accounts",
        "players",
    )
    return aggregate(
        exploded,
        [*by, "activity_month"],
        "max(n_rows) AS n_rows",
        "max(month_accounts) AS month_accounts",
        "greatest(max(month_accounts), hll_sketch_estimate(hll_union_agg(players))) AS retained_accounts",
    ).filter("n_rows IS NOT NULL")


def estimate_auc(
    predictions: DataFrame, by: Sequence[str] = ("partner_id",)
) -> DataFrame:
    """Estimate each group's AUC-ROC to within 0.003, regardless of the score distribution.

    Each class is reduced to `AUC_QUANTILE_POINTS` evenly spaced quantiles, whose CDF is within
    1 / (2 * AUC_QUANTILE_POINTS) + 1 / QUANTILE_ACCURACY of the true CDF. The errors of the two classes are additive.
    """
    probabilities = f"array({', '.join(f'{(i + 0.5) / AUC_QUANTILE_POINTS}D' for i in range(AUC_QUANTILE_POINTS))})"

    def sketch_expr(label: int) -> str:
        return f"percentile_approx(IF(label = {label}, score, NULL), {probabilities}, {QUANTILE_ACCURACY})"

    group_cols = [*by, "positives", "negatives"]
    quantile_points = (
        aggregate(
            with_known(filter_valid_predictions(predictions), by),
            by,
            "count_if(label = 1) AS positives",
            "count_if(label = 0) AS negatives",
            f"array({sketch_expr(0)}, {sketch_expr(1)}) AS classes",
        )
        .selectExpr(*group_cols, "posexplode(classes) AS (label, scores)")
        .selectExpr(*group_cols, "label", "explode(scores) AS score")
    )
    counts = aggregate(
        quantile_points,
        [*group_cols, "score"],
        "sum(label) AS ones",
        "sum(1 - label) AS zeros",
    )
    ranked = counts.selectExpr(
        "*", f"sum(zeros) {over(by, 'score')} - zeros / 2 AS beaten"
    )
    return aggregate(
        ranked,
        group_cols,
        "try_divide(sum(ones * beaten), sum(ones) * sum(zeros)) AS auc_estimate",
    )
