"""Queries for the accuracy, calibration and drift of served scores in the window before the snapshot date."""

import datetime as dt
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewise.frames import stacked
from lapsewise.operators import accuracy, health
from lapsewise.operators.validation import get_valid_configs
from lapsewise.plans import monitoring
from lapsewise.queries import inputs
from lapsewise.queries.inputs import SNAPSHOT
from lapsewise.schemas import MONITORED_FEATURES, SEGMENT_KEY
from lapsewise.sources.metrics_log import read_log
from lapsewise.sources.reference_files import reference_values
from lapsewise.sources.tables import read_table, get_table_path
from lapsewise.workspace import concurrently, new_folder


def _get_monitoring_input_paths(data_dir: str) -> tuple[str, str]:
    return get_table_path(data_dir, "predictions"), get_table_path(
        data_dir, "ref_sample"
    )


def labelled_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled scores from the 60 days before the snapshot date."""
    return health.get_labelled_window(
        inputs.predictions(spark, data_dir), SNAPSHOT
    ).drop("run_id")


def segment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking and calibration metrics per partner and state."""
    return accuracy.accuracy(labelled_window(spark, data_dir), SEGMENT_KEY)


def reliability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn in ten equal-frequency bins."""
    return accuracy.reliability_curve(labelled_window(spark, data_dir))


def weekly_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy metrics over a trailing 60-day window for each Monday."""
    return health.compute_weekly_metrics(inputs.predictions(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitored feature's drift from the training reference sample."""
    return health.compute_feature_drift(
        labelled_window(spark, data_dir), read_table(spark, data_dir, "ref_sample")
    )


def segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deposit drift per partner and state."""
    reference_df = read_table(spark, data_dir, "ref_sample")
    return health.compute_segment_drift(
        labelled_window(spark, data_dir), reference_df, SNAPSHOT
    )


def top_drifting_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five segments with the highest deposit drift."""
    return health.get_top_drifting_segments(segment_drift(spark, data_dir))


def read_reference_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature values from the partners' valid JSON drift reference files."""
    return monitoring.load_reference_files(
        spark, get_table_path(data_dir, "reference_files"), new_folder(spark)
    )


def build_drift_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the accounts and feature values that form each partner's drift reference."""
    return monitoring.build_drift_reference(
        spark, inputs.get_activity_path(data_dir), new_folder(spark)
    )


def partner_training_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift per partner and feature against all of the partner's training accounts rather than a sample."""
    training_df = stacked(
        inputs.accounts(spark, data_dir).rows,
        MONITORED_FEATURES,
        ["partner_id"],
        "feature",
    )
    return health.compute_partner_drift(labelled_window(spark, data_dir), training_df)


def own_reference_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift per configured segment and feature against the reference files named in the segment's config."""
    return health.compute_segment_reference_drift(
        labelled_window(spark, data_dir),
        get_valid_configs(read_table(spark, data_dir, "segment_config")),
        reference_values(read_table(spark, data_dir, "reference_files")),
    )


def model_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model health check and return the metrics row it logs."""
    log_path = new_folder(spark)
    segments_path = new_folder(spark)
    return monitoring.check_model_health(
        spark, *_get_monitoring_input_paths(data_dir), log_path, segments_path, SNAPSHOT
    )


def append_metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics log after three more health checks: two for the snapshot date and one for a week earlier."""
    log_path = new_folder(spark)
    monitoring.import_metrics_history(
        spark, get_table_path(data_dir, "metrics_history"), log_path
    )

    def run_health_check(snapshot: dt.date) -> None:
        with suppress(health.EmptyWindowError):
            monitoring.check_model_health(
                spark,
                *_get_monitoring_input_paths(data_dir),
                log_path,
                snapshot=snapshot
            )

    concurrently(
        spark,
        *(
            partial(run_health_check, day)
            for day in (SNAPSHOT - dt.timedelta(7), SNAPSHOT, SNAPSHOT)
        )
    )
    return read_log(spark, log_path)


def retrain_control_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the control table that flags segments for retraining or recalibration."""
    runs_path = get_table_path(data_dir, "model_runs")
    control_path = new_folder(spark)
    return monitoring.update_control_table(
        spark, *_get_monitoring_input_paths(data_dir), runs_path, control_path, SNAPSHOT
    )


def nightly_monitoring_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly label backfill, health check and segment flagging, and return the control table."""
    table_names = ("predictions", "player_activity", "ref_sample", "model_runs")
    paths = [get_table_path(data_dir, name) for name in table_names]
    return monitoring.run_nightly_cycle(spark, *paths, new_folder(spark), SNAPSHOT)


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid score with its calibrated value."""
    calibrated_df = monitoring.recalibrate(
        spark, get_table_path(data_dir, "predictions"), new_folder(spark), SNAPSHOT
    )
    return calibrated_df.select(
        "account_id", "score_ts", "score", "label", "in_window", "calibrated_score"
    )


def recalibrate_flagged_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each poorly calibrated segment and return every valid score with its calibrated value."""
    paths = (
        *_get_monitoring_input_paths(data_dir),
        get_table_path(data_dir, "model_runs"),
    )
    return monitoring.recalibrate_flagged_segments(
        spark, *paths, new_folder(spark), SNAPSHOT
    ).select(
        "account_id",
        *SEGMENT_KEY,
        "score_ts",
        "run_id",
        "score",
        "label",
        "in_window",
        "corrected",
        "calibrated_score"
    )
