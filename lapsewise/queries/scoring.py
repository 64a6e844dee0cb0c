"""Queries for scoring new players and publishing scores."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lapsewise.frames import summarize
from lapsewise.operators import encoding
from lapsewise.operators.features import scoring_features
from lapsewise.operators.scores import get_daily_scores
from lapsewise.operators.validation import SCORING_KEY, validate_scoring_rows
from lapsewise.plans import scoring, training
from lapsewise.queries import inputs
from lapsewise.sources.tables import read_table, get_table_path, write_parquet
from lapsewise.workspace import concurrently, new_folder


def validate_scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated scoring input with a validation status for each row."""
    return scoring.validate_players(
        spark, get_table_path(data_dir, "new_players"), new_folder(spark)
    )


def encode_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode features for valid new players, using the caps and categories from the training data."""
    (accounts, caps), validated_df = concurrently(
        spark,
        lambda: inputs.accounts(spark, data_dir),
        lambda: validate_scoring_rows(read_table(spark, data_dir, "new_players")),
    )
    features_df = scoring_features(validated_df.filter("status = 'ok'"), caps)
    return encoding.encode(features_df, encoding.feature_list(accounts), SCORING_KEY)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid new player with the published model."""
    model = inputs.build_published_model(spark, data_dir)
    return scoring.score_players(
        spark, get_table_path(data_dir, "new_players"), model, new_folder(spark)
    )


def nightly_segment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid new player with their segment's model and return the stored scores for all batch dates."""
    activity_path = inputs.get_activity_path(data_dir)
    config_path = get_table_path(data_dir, "segment_config")
    registry_dir = new_folder(spark)
    output_dir = new_folder(spark)
    training.train_all_models(
        spark, activity_path, config_path, registry_dir, "initial"
    )
    scoring.score_night(
        spark, get_table_path(data_dir, "new_players"), registry_dir, output_dir
    )
    return scoring.read_nightly_scores(spark, output_dir)


def publish_score_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dates, republish the latest date, and return the published scores."""
    predictions_path = get_table_path(data_dir, "predictions")
    output_dir = new_folder(spark)
    scoring.publish_scores(spark, predictions_path, output_dir)
    latest_date = summarize(
        inputs.predictions(spark, data_dir), "CAST(max(score_ts) AS DATE)"
    )[0]
    scoring.publish_scores(spark, predictions_path, output_dir, latest_date)
    return scoring.read_published_scores(spark, output_dir)


def top_risk_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10% of scored players by churn risk for each partner and date."""
    scores_path = new_folder(spark)
    write_parquet(get_daily_scores(inputs.predictions(spark, data_dir)), scores_path)
    return scoring.export_riskiest_accounts(spark, scores_path, new_folder(spark))


def daily_score_store_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for 2024-06-01, then for 2024-07-01 with all other dates; return live and archived scores."""
    predictions_path = get_table_path(data_dir, "predictions")
    output_dir = new_folder(spark)
    scoring.run_daily_cycle(spark, predictions_path, output_dir, dt.date(2024, 6, 1))
    scoring.run_daily_cycle(
        spark,
        predictions_path,
        output_dir,
        dt.date(2024, 7, 1),
        publish_before=dt.date.max,
    )
    return scoring.read_tiered_scores(spark, output_dir)
