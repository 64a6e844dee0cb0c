"""Classification metrics for scores at a decision threshold."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from lapsewise.frames import aggregate, fill_steps, with_known
from lapsewise.functions.numbers import (
    DECISION_THRESHOLD,
    predicted_label,
    ratio_or_zero,
)
from lapsewise.functions.sql import CUMULATIVE_FRAME, FULL_PARTITION_FRAME, over
from lapsewise.operators.accuracy import filter_valid_predictions

_CONFUSION_CELLS = list(product((0, 1), repeat=2))


def _confusion_counts(predictions: DataFrame, threshold: float) -> DataFrame:
    """Return one row of confusion counts, where e.g. `n_10` counts rows labelled 1 and predicted 0."""
    predicted = predicted_label("score", threshold)
    count_exprs = [
        f"count_if(label = {a} AND {predicted} = {b}) AS n_{a}{b}"
        for a, b in _CONFUSION_CELLS
    ]
    return filter_valid_predictions(predictions).selectExpr(*count_exprs)


def confusion_matrix(
    predictions: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return the row count for each pair of actual and predicted label, including zero counts."""
    stack_args = ", ".join(f"{a}, {b}, n_{a}{b}" for a, b in _CONFUSION_CELLS)
    return _confusion_counts(predictions, threshold).selectExpr(
        f"stack(4, {stack_args}) AS (label, predicted, n)"
    )


def classification_report(
    predictions: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return per-class, macro and weighted precision, recall, F1 and support, with accuracy in the `f1` column."""
    metrics = ("precision", "recall", "f1")
    per_class_exprs = []
    for label in (0, 1):
        tp = f"n_{label}{label}"
        support = f"n_{label}0 + n_{label}1"
        n_predicted = f"n_0{label} + n_1{label}"
        per_class_exprs += [
            f"{ratio_or_zero(tp, n_predicted)} AS precision_{label}",
            f"{ratio_or_zero(tp, support)} AS recall_{label}",
            f"{ratio_or_zero(f'2 * {tp}', f'{support} + {n_predicted}')} AS f1_{label}",
            f"{support} AS support_{label}",
        ]
    total_support = "support_0 + support_1"
    weighted_avgs = [
        ratio_or_zero(f"{m}_0 * support_0 + {m}_1 * support_1", total_support)
        for m in metrics
    ]
    report_rows = {
        "0": [*(f"{m}_0" for m in metrics), "support_0"],
        "1": [*(f"{m}_1" for m in metrics), "support_1"],
        "accuracy": [
            "NULL",
            "NULL",
            ratio_or_zero("n_00 + n_11", total_support),
            total_support,
        ],
        "macro avg": [*(f"({m}_0 + {m}_1) / 2" for m in metrics), total_support],
        "weighted avg": [*weighted_avgs, total_support],
    }
    stack_args = ", ".join(
        f"'{entry}', {', '.join(values)}" for entry, values in report_rows.items()
    )
    return (
        _confusion_counts(predictions, threshold)
        .selectExpr("*", *per_class_exprs)
        .selectExpr(
            f"stack({len(report_rows)}, {stack_args}) AS (entry, precision, recall, f1, support)"
        )
    )


def threshold_tradeoff(
    predictions: DataFrame, by: Sequence[str] = ("partner_id",)
) -> DataFrame:
    """Return each group's confusion counts, precision, recall and false positive rate at every 1% threshold.

    Each row is counted once, at the highest threshold its score meets, and the counts are then summed cumulatively.
    """
    rounded_pct = "CAST(score * 100 + 0.5D AS INT)"
    threshold_expr = (
        f"{rounded_pct} - IF(score >= {rounded_pct} / 100, 0, 1) AS threshold_pct"
    )
    counts = aggregate(
        with_known(filter_valid_predictions(predictions), by).selectExpr(
            *by, threshold_expr, "label"
        ),
        [*by, "threshold_pct"],
        "count_if(label = 1) AS ones",
        "count_if(label = 0) AS zeros",
    )
    running_window, full_window = (
        over(by, "threshold_pct DESC", frame)
        for frame in (CUMULATIVE_FRAME, FULL_PARTITION_FRAME)
    )
    return (
        fill_steps(
            counts, by, "threshold_pct", "sequence(0, 100)", zero=["ones", "zeros"]
        )
        .selectExpr(
            *by,
            "threshold_pct",
            f"sum(ones) {running_window} AS tp",
            f"sum(zeros) {running_window} AS fp",
            f"sum(ones) {full_window} - sum(ones) {running_window} AS fn",
            f"sum(zeros) {full_window} - sum(zeros) {running_window} AS tn",
        )
        .selectExpr(
            "*",
            f"{ratio_or_zero('tp', 'tp + fp')} AS precision",
            f"{ratio_or_zero('tp', 'tp + fn')} AS recall",
            f"{ratio_or_zero('fp', 'fp + tn')} AS false_alarm_rate",
        )
    )
