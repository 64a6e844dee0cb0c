"""Streaming jobs that read Parquet files from a landing directory. Each run processes only the new files."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.schemas import (
    ACTIVITY_SCHEMA,
    ACTIVITY_FEED_SCHEMA,
    NEW_PLAYERS_SCHEMA,
    PREDICTIONS_SCHEMA,
)
from lapsewise.sources.reference_files import read_drift_reference
from lapsewise.streaming import activity, scores
from lapsewise.streaming.runtime import read_file_stream


def follow_feed(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Upsert the latest version of each player-month from the activity feed."""
    return activity.upsert_latest_records(
        read_file_stream(spark, landing_dir, ACTIVITY_FEED_SCHEMA), output_dir
    )


def follow_silence(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Update each account's last activity and churn status from the activity stream."""
    return activity.compute_account_inactivity(
        activity.upsert_active_months(
            read_file_stream(spark, landing_dir, ACTIVITY_SCHEMA), output_dir
        )
    )


def follow_spells(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Update each account's activity spells. This job can share its `output_dir` with `follow_silence`."""
    return activity.compute_activity_spells(
        activity.upsert_active_months(
            read_file_stream(spark, landing_dir, ACTIVITY_SCHEMA), output_dir
        )
    )


def follow_new_players(
    spark: SparkSession,
    landing_dir: str,
    model_dir: str,
    output_dir: str,
    corrections_path: str | None = None,
) -> DataFrame:
    """Score the stream of new players with a published model, applying any saved segment calibrators."""
    return scores.score_player_stream(
        read_file_stream(spark, landing_dir, NEW_PLAYERS_SCHEMA),
        model_dir,
        output_dir,
        corrections_path,
    )


def follow_latest_scores(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Update each player's latest churn probability from the prediction stream."""
    return scores.maintain_latest_scores(
        read_file_stream(spark, landing_dir, PREDICTIONS_SCHEMA), output_dir
    )


def follow_health(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Update each partner's weekly error and calibration metrics from the stream of labelled predictions."""
    return scores.maintain_rolling_health(
        read_file_stream(spark, landing_dir, PREDICTIONS_SCHEMA), output_dir
    )


def follow_drift(
    spark: SparkSession, landing_dir: str, reference_path: str, output_dir: str
) -> DataFrame:
    """Update each partner's weekly deposit drift from the prediction stream."""
    reference = read_drift_reference(spark, reference_path)
    return scores.maintain_weekly_drift(
        read_file_stream(spark, landing_dir, PREDICTIONS_SCHEMA), reference, output_dir
    )
