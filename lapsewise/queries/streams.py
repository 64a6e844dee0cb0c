"""Queries that replay a full table through a streaming job and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.queries import inputs
from lapsewise.schemas import TABLE_SCHEMAS
from lapsewise.sources.tables import read_table, get_table_path
from lapsewise.streaming import activity, scores
from lapsewise.streaming.runtime import replay_as_stream
from lapsewise.workspace import new_folder


def _create_replay_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, str]:
    work_dir = new_folder(spark)
    return (
        replay_as_stream(
            spark,
            get_table_path(data_dir, table_name),
            TABLE_SCHEMAS[table_name],
            work_dir,
        ),
        work_dir,
    )


def stream_activity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the activity feed and return the latest record for each player-month."""
    return activity.upsert_latest_records(
        *_create_replay_stream(spark, data_dir, "activity_feed")
    )


def stream_account_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's last active month and churn status."""
    active_months = activity.upsert_active_months(
        *_create_replay_stream(spark, data_dir, "player_activity")
    )
    return activity.compute_account_inactivity(active_months)


def stream_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's activity spells, flagging reactivations after churn."""
    active_months = activity.upsert_active_months(
        *_create_replay_stream(spark, data_dir, "player_activity")
    )
    return activity.compute_activity_spells(active_months)


def stream_score_new_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid incoming row with the published model."""
    players_stream, work_dir = _create_replay_stream(spark, data_dir, "new_players")
    return scores.score_player_stream(
        players_stream, inputs.build_published_model(spark, data_dir), work_dir
    )


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest churn probability for each player."""
    return scores.maintain_latest_scores(
        *_create_replay_stream(spark, data_dir, "predictions")
    )


def stream_rolling_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error and calibration metrics per partner over a trailing 60-day window ending each Monday."""
    return scores.maintain_rolling_health(
        *_create_replay_stream(spark, data_dir, "predictions")
    )


def stream_weekly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly drift of the deposit feature for each partner."""
    predictions_stream, work_dir = _create_replay_stream(spark, data_dir, "predictions")
    return scores.maintain_weekly_drift(
        predictions_stream, read_table(spark, data_dir, "ref_sample"), work_dir
    )
