"""Exact ranking and calibration metrics for a `score` against a binary `label`, with optional grouping.

All metrics are derived from one table of each group's distinct scores and their cumulative counts. An
undefined metric, such as AUC-ROC for a single-class group, is null so that no segment can fail a job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lapsewise.frames import aggregate, constant_rows, summarize
from lapsewise.functions.numbers import is_probability
from lapsewise.functions.sql import over, typed_literal
from lapsewise.operators.ranks import with_row_numbers, with_running_totals
from lapsewise.workspace import materialize

CALIBRATION_BINS = 10

_NEGATIVES_BELOW_EXPR = "(n_below - positives_below + (n - positives) / 2)"


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a score in [0, 1]."""
    return predictions.filter(f"label IN (0, 1) AND {is_probability('score')}")


def ranked_scores(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's distinct scores with the counts `n` and `positives`, and running totals of both."""
    counts = aggregate(
        filter_valid_predictions(predictions),
        [*by, "score"],
        "count(*) AS n",
        "count_if(label = 1) AS positives",
    )
    return with_running_totals(counts, by, "score", ["n", "positives"])


def _upper_edge_index(n_bins: int) -> str:
    """Build the SQL expression for the index of the upper quantile edge of a score's bin.

    Bins are right-closed, so this is the first edge at or above the score. The lowest score belongs to the
    first bin and uses the first edge strictly above it. Both cases depend only on the score's ranks.
    """
    max_rank = "greatest(n_total - 1, 1)"
    return f"""IF(n_below = 0, {n_bins} * (n - 1) DIV {max_rank} + 1,
        ({n_bins} * n_below + {max_rank} - 1) DIV {max_rank})"""


def accuracy(
    predictions: DataFrame, by: Sequence[str] = (), n_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute `n_records`, `positives`, `auc_roc`, `auc_pr`, `brier` and `ece` for each group.

    Ties count as half in AUC-ROC. `auc_pr` is average precision (a step-wise sum, not a trapezoidal area).
    `ece` is the expected calibration error over equal-frequency bins, and is null if all scores are equal.
    """
    binned = aggregate(
        ranked_scores(predictions, by).selectExpr(
            "*", f"{_upper_edge_index(n_bins)} AS edge"
        ),
        [*by, "edge"],
        "sum(n) AS n",
        "sum(positives) AS positives",
        "count(*) AS scores",
        f"sum(positives * {_NEGATIVES_BELOW_EXPR}) AS wins",
        "sum(positives * ((positives_total - positives_below) / (n_total - n_below))) AS precisions",
        "sum(positives * pow(1 - score, 2) + (n - positives) * pow(score, 2)) AS squared_error",
        "abs(sum(positives - n * score)) AS gap",
    )
    return aggregate(
        binned,
        by,
        "coalesce(sum(n), 0) AS n_records",
        "coalesce(sum(positives), 0) AS positives",
        "try_divide(sum(wins), double(sum(positives)) * sum(n - positives)) AS auc_roc",
        "try_divide(sum(precisions), sum(positives)) AS auc_pr",
        "sum(squared_error) / sum(n) AS brier",
        "IF(sum(scores) > 1, sum(gap) / sum(n), NULL) AS ece",
    )


def overall_accuracy(predictions: DataFrame) -> dict[str, float | int | None]:
    """Return the ungrouped `accuracy` metrics as a dict for use in reports."""
    return accuracy(predictions).collect()[0].asDict()


def reliability_curve(
    predictions: DataFrame, by: Sequence[str] = (), n_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the mean score and mean label per bin, using deduplicated interpolated quantiles as edges.

    Empty bins are omitted without renumbering the others. A group whose scores are all equal has no bins.
    """

    def build_edge_scores_expr(offset: int) -> str:
        positions = [
            f"{i} * (n_total - 1) DIV {n_bins} + {offset}" for i in range(n_bins + 1)
        ]
        return f"array({', '.join(f'max(IF(n_below <= {position}, score, NULL))' for position in positions)})"

    binned = aggregate(
        ranked_scores(predictions, by)
        .filter("n < n_total")
        .selectExpr("*", f"{_upper_edge_index(n_bins)} AS edge"),
        [*by, "edge", "n_total"],
        "sum(n) AS n_records",
        "sum(n * score) / sum(n) AS mean_score",
        "sum(positives) / sum(n) AS mean_label",
        f"{build_edge_scores_expr(0)} AS lows",
        f"{build_edge_scores_expr(1)} AS highs",
    )

    def interpolate_edge(i: int) -> str:
        low = f"max(lows[{i}]) {over(by)}"
        high = f"max(highs[{i}]) {over(by)}"
        return f"{low} + ({i} * (n_total - 1) % {n_bins}) / {n_bins} * ({high} - {low})"

    return (
        binned.selectExpr(
            "*",
            f"array({', '.join(map(interpolate_edge, range(n_bins + 1)))}) AS edges",
        )
        .selectExpr("*", "array_distinct(slice(edges, 1, int(edge))) AS lower_edges")
        .selectExpr(
            *by,
            "size(lower_edges) AS bin",
            "array_max(lower_edges) AS lower_edge",
            "edges[int(edge)] AS upper_edge",
            "n_records",
            "mean_score",
            "mean_label",
        )
    )


def roc_curve(predictions: DataFrame, drop_intermediate: bool = True) -> DataFrame:
    """Compute the exact ROC curve, including the origin (null threshold), with its `area` on every row.

    `drop_intermediate` drops interior points whose step equals the next step, since they are collinear.
    """
    ranked = materialize(ranked_scores(predictions))
    positives, negatives, area = summarize(
        ranked,
        "sum(positives)",
        "sum(n - positives)",
        f"try_divide(sum(positives * {_NEGATIVES_BELOW_EXPR}), double(sum(positives)) * sum(n - positives))",
    )
    points = ranked
    if drop_intermediate:
        next_lower = ranked.selectExpr("n_upto AS n_below", "n", "positives").filter(
            "n_below + n < n_total"
        )
        points = ranked.join(next_lower, next_lower.columns, "left_anti")
    column_types = {"threshold": "double", "fp": "bigint", "tp": "bigint"}
    origin = constant_rows(predictions.sparkSession, [(None, 0, 0)], column_types)
    tp_expr = "positives_total - positives_below"
    return origin.union(
        points.selectExpr("score", f"n_total - n_below - ({tp_expr})", tp_expr)
    ).selectExpr(
        "*",
        f"try_divide(fp, {typed_literal(negatives, 'BIGINT')}) AS fpr",
        f"try_divide(tp, {typed_literal(positives, 'BIGINT')}) AS tpr",
        f"{typed_literal(area, 'DOUBLE')} AS area",
    )


def curve_area(curve: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with the trapezoidal `area` under a curve, ordering its points by `x`, then `y`."""
    points = with_row_numbers(
        curve.selectExpr(f"{x} AS x", f"{y} AS y"), [], ["x", "y"]
    )
    previous = points.selectExpr(
        "row_no + 1 AS row_no", "x AS previous_x", "y AS previous_y"
    )
    return points.join(previous, "row_no").selectExpr(
        "sum((x - previous_x) * (y + previous_y) / 2) AS area"
    )
