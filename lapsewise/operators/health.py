"""Production model monitoring: recent accuracy, feature drift, and retraining and recalibration flags."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from lapsewise.frames import assign, constant_rows, fill_steps, lookup_side, stacked
from lapsewise.functions.numbers import exceeds, finite_or_null
from lapsewise.functions.sql import literal, over
from lapsewise.operators.accuracy import (
    accuracy,
    filter_valid_predictions,
    overall_accuracy,
)
from lapsewise.operators.drift import DRIFT_THRESHOLD, drift, shared_reference_drift
from lapsewise.schemas import (
    METRICS_LOG_SCHEMA,
    MONITORED_FEATURES,
    SEGMENT_KEY,
    find_date_column,
)
from lapsewise.workspace import concurrently

WINDOW_DAYS = 60
PRIMARY_DRIFT_FEATURE = "total_deposit_log"
# Monitoring window columns read by `compute_health_summary`, `compute_segment_drift` and `compute_control_flags`.
HEALTH_COLUMNS = (*SEGMENT_KEY, "score", "label", f"feature_{PRIMARY_DRIFT_FEATURE}")


class EmptyWindowError(ValueError):
    """Raised when the monitoring window contains no labelled predictions."""


@dataclass(frozen=True)
class HealthThresholds:
    """Degradation thresholds above which a segment is flagged."""

    auc_drop: float = 0.05
    drift: float = DRIFT_THRESHOLD
    calibration_error: float = 0.05


def in_window(snapshot: dt.date, window_days: int = WINDOW_DAYS) -> str:
    """Return a SQL predicate for `score_ts` from 00:00 on the window's first day to 00:00 on `snapshot`, inclusive."""
    end = dt.datetime.combine(snapshot, dt.time.min)
    return f"(score_ts >= {literal(end - dt.timedelta(window_days))} AND score_ts <= {literal(end)})"


def get_labelled_window(
    predictions: DataFrame,
    snapshot: dt.date,
    window_days: int = WINDOW_DAYS,
    label_lag_days: int = 0,
) -> DataFrame:
    """Return the valid labelled predictions in the trailing window, with NaN and infinite features set to null.

    Labels take months to become final, so `label_lag_days` shifts the window back to a period where they are.
    """
    end = snapshot - dt.timedelta(label_lag_days)
    df = filter_valid_predictions(predictions).filter(in_window(end, window_days))
    if date_col := find_date_column(df):
        # Filter on the date column as well to enable partition pruning on date-partitioned tables.
        df = df.filter(
            f"{date_col} BETWEEN {literal(end - dt.timedelta(window_days))} AND {literal(end)}"
        )
    return assign(
        df,
        {
            name: finite_or_null(name)
            for name in df.columns
            if name.startswith("feature_")
        },
    )


def _unpivot_served_features(
    window: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    return stacked(
        window, {name: f"feature_{name}" for name in features}, id_cols, "feature"
    )


def _only(reference: DataFrame, features: Sequence[str]) -> DataFrame:
    return reference.filter(f"feature IN ({', '.join(map(literal, features))})")


def compute_feature_drift(
    window: DataFrame,
    reference: DataFrame,
    features: Sequence[str] = MONITORED_FEATURES,
) -> DataFrame:
    """Return one row per feature with its drift across all segments."""
    drift_df = drift(
        _unpivot_served_features(window, features), _only(reference, features)
    )
    return fill_steps(
        drift_df, [], "feature", literal(features), zero=["n_current", "n_reference"]
    )


def compute_segment_drift(
    window: DataFrame, reference: DataFrame, snapshot: dt.date
) -> DataFrame:
    """Compute each segment's deposit drift against the reference shared by all segments."""
    features = [PRIMARY_DRIFT_FEATURE]
    current = _unpivot_served_features(window, features, SEGMENT_KEY)
    return shared_reference_drift(
        current, _only(reference, features), SEGMENT_KEY
    ).selectExpr(
        f"{literal(snapshot)} AS snapshot",
        *SEGMENT_KEY,
        "n_current",
        f"kl AS psi_{PRIMARY_DRIFT_FEATURE}",
    )


def get_top_drifting_segments(segment_drift: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `compute_segment_drift` rows with the highest drift, breaking ties at nine decimals by segment."""
    drift_col = f"psi_{PRIMARY_DRIFT_FEATURE}"
    sort_cols = ["steadiness", *SEGMENT_KEY]
    return (
        segment_drift.filter(f"{drift_col} IS NOT NULL")
        .selectExpr("*", f"-round({drift_col}, 9) AS steadiness")
        .orderBy(*sort_cols)
        .limit(top_n)
        .selectExpr(
            f"row_number() {over([], ', '.join(sort_cols))} AS drift_rank",
            *SEGMENT_KEY,
            "n_current",
            drift_col,
        )
    )


def compute_segment_reference_drift(
    window: DataFrame,
    segments: DataFrame,
    reference_values: DataFrame,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute drift per segment and feature against the `reference_values` of the segment's `ref_bucket`."""
    keys = [*SEGMENT_KEY, "ref_bucket"]
    with_ref_bucket = window.join(
        lookup_side(segments.select(*keys)), list(SEGMENT_KEY)
    )
    drift_df = shared_reference_drift(
        _unpivot_served_features(with_ref_bucket, MONITORED_FEATURES, keys),
        _only(reference_values, MONITORED_FEATURES),
        SEGMENT_KEY,
        on=["ref_bucket", "feature"],
    )
    return drift_df.selectExpr(
        *SEGMENT_KEY,
        "feature",
        "n_current",
        "n_reference",
        "kl",
        f"{exceeds('kl', threshold)} AS drifted",
    )


def compute_partner_drift(window: DataFrame, reference_values: DataFrame) -> DataFrame:
    """Compute drift per feature for each partner in the window against that partner's `reference_values`.

    Values are rounded to nine decimals because the logarithm of an amount can differ in the last bit between
    systems. Drift is null for a feature with no finite values in the window.
    """
    samples = (
        _unpivot_served_features(window, MONITORED_FEATURES, ["partner_id"]),
        reference_values,
    )
    current, reference = (
        assign(sample, {"value": "rint(value * 1e9) / 1e9"}) for sample in samples
    )
    partners = window.filter("partner_id IS NOT NULL").select("partner_id").distinct()
    expected_keys = partners.selectExpr(
        "*", f"explode({literal(MONITORED_FEATURES)}) AS feature"
    )
    drift_df = expected_keys.join(
        drift(current, reference, expected_keys.columns), expected_keys.columns, "left"
    )
    return drift_df.fillna(0, ["n_current", "n_reference"])


def compute_health_summary(
    window: DataFrame, reference: DataFrame, snapshot: dt.date, window_days: int
) -> DataFrame:
    """Build a monitoring run's metrics log row. Raises `EmptyWindowError` if there are no labelled predictions."""
    spark = window.sparkSession
    features = [PRIMARY_DRIFT_FEATURE]
    metrics, drift_row = concurrently(
        spark,
        lambda: overall_accuracy(window),
        lambda: drift(
            _unpivot_served_features(window, features),
            _only(reference, features),
            by=[],
        ).collect()[0],
    )
    if metrics["n_records"] == 0:
        raise EmptyWindowError(
            f"No labelled score lies in the {window_days} days up to {snapshot}."
        )
    values = {
        **metrics,
        "snapshot": snapshot,
        "window_days": window_days,
        f"psi_{PRIMARY_DRIFT_FEATURE}": drift_row.kl,
    }
    column_types = {
        field.name: field.dataType.simpleString() for field in METRICS_LOG_SCHEMA
    }
    return constant_rows(spark, [[values[name] for name in column_types]], column_types)


def explode_weekly_windows(
    predictions: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Explode each valid prediction into one row per Monday `snapshot` whose window (see `in_window`) contains it."""
    first_monday = "next_day(CAST(score_ts - INTERVAL 1 MICROSECOND AS DATE), 'Monday')"
    return (
        filter_valid_predictions(predictions)
        .selectExpr("*", f"{first_monday} AS _first")
        .selectExpr("*", f"explode({literal(range(0, window_days + 1, 7))}) AS _later")
        .selectExpr("* EXCEPT (_first, _later)", "date_add(_first, _later) AS snapshot")
        .filter(f"datediff(snapshot, CAST(score_ts AS DATE)) <= {window_days}")
    )


def compute_weekly_metrics(
    predictions: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute trailing-window accuracy metrics for every Monday up to the latest score, in a single query plan."""
    max_score_date = predictions.selectExpr("CAST(max(score_ts) AS DATE)").scalar()
    windows = explode_weekly_windows(predictions, window_days).filter(
        col("snapshot") <= max_score_date
    )
    return accuracy(windows, ["snapshot"]).drop("ece")


def compute_control_flags(
    window: DataFrame,
    reference: DataFrame,
    versions: DataFrame,
    snapshot: dt.date,
    thresholds: HealthThresholds = HealthThresholds(),
) -> DataFrame:
    """Flag whether the model of each segment in the window needs retraining or recalibration.

    The benchmark is the segment's training AUC-ROC in `versions`, falling back to the global model's.
    Values are rounded to nine decimals so that floating-point summation order cannot flip a flag.
    """
    metrics, drift_df, benchmarks = concurrently(
        window.sparkSession,
        lambda: accuracy(window, SEGMENT_KEY),
        lambda: compute_segment_drift(window, reference, snapshot),
        lambda: lookup_side(versions.selectExpr(*SEGMENT_KEY, "auc_roc AS own_auc")),
    )
    global_auc = (
        benchmarks.filter("partner_id IS NULL AND state IS NULL")
        .selectExpr("max(own_auc)")
        .scalar()
    )
    auc_degraded = exceeds("round(benchmark_auc - auc_roc, 9)", thresholds.auc_drop)
    drifted = exceeds(f"round(psi_{PRIMARY_DRIFT_FEATURE}, 9)", thresholds.drift)
    return (
        metrics.join(drift_df, list(SEGMENT_KEY))
        .join(benchmarks, list(SEGMENT_KEY), "left")
        .withColumn("benchmark_auc", coalesce("own_auc", global_auc))
        .selectExpr(
            *SEGMENT_KEY,
            "snapshot",
            "n_records",
            "auc_roc",
            "benchmark_auc",
            "ece",
            f"psi_{PRIMARY_DRIFT_FEATURE}",
            f"{auc_degraded} OR {drifted} AS needs_retrain",
            f"{exceeds('round(ece, 9)', thresholds.calibration_error)} AS needs_recalibration",
        )
    )
