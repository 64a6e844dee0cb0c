"""Queries for feature engineering, train/test splits and the quick-churn models."""

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from lapsewise.functions.sql import typed_literal
from lapsewise.models import clustering
from lapsewise.models.logistic import quick_churn_coefficients
from lapsewise.operators import cleaning, features, validation
from lapsewise.operators.splits import with_holdout
from lapsewise.operators.versions import parse_runs
from lapsewise.plans import (
    maintenance,
    monitoring,
    preparation,
    scoring,
    studies,
    training,
)
from lapsewise.queries import inputs
from lapsewise.schemas import MONITORED_FEATURES, TARGET_COLUMN
from lapsewise.sources.tables import read_table, get_table_path
from lapsewise.workspace import concurrently, new_folder

BACKTEST_CUTOFF = dt.date(2023, 1, 1)


def first_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier's training table of first-month features."""
    return preparation.write_feature_table(
        spark, inputs.get_activity_path(data_dir), new_folder(spark)
    )


def trajectory_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each player's full monthly activity time series."""
    return features.trajectories(
        cleaning.clean_activity(inputs.read_raw_activity(spark, data_dir)).rows
    )


def stratified_account_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the accounts in the stratified test sets of the retention baseline and the classifier."""
    labels_df = inputs.lifetimes(spark, data_dir).select(
        "account_id", "event", TARGET_COLUMN
    )
    return with_holdout(
        with_holdout(labels_df, "event", "baseline_test"),
        TARGET_COLUMN,
        "classifier_test",
    )


def encoded_feature_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the classifier's input features in order, after one-hot encoding."""
    return preparation.list_model_inputs(
        spark, inputs.get_activity_path(data_dir), new_folder(spark)
    )


def early_churn_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on 80% of accounts and score every account."""
    return training.evaluate_classifier(
        spark, inputs.build_cleaned_table(spark, data_dir), new_folder(spark)
    )


def train_and_publish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on all accounts, publish it and return every account's score."""
    scored_df = training.train_and_publish(
        spark, inputs.build_feature_table(spark, data_dir), new_folder(spark)
    )
    return scored_df.select("account_id", TARGET_COLUMN, "score")


def retrain_global_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid new players with models trained before and after the feed upsert, adding each run's benchmark."""
    export_path = inputs.get_activity_path(data_dir)
    registry_path = new_folder(spark)
    merged_path = new_folder(spark)
    maintenance.import_activity(spark, export_path, merged_path)
    maintenance.merge_feed(
        spark, get_table_path(data_dir, "activity_feed"), merged_path, new_folder(spark)
    )
    train = partial(training.train_overall_model, spark, side_by_side=2)
    registry_df = train(
        merged_path,
        registry_path,
        "feed",
        earlier=lambda: train(export_path, registry_path, "export"),
    )
    runs = parse_runs(registry_df).orderBy("run_id").collect()
    score = partial(
        scoring.score_with_run,
        spark,
        get_table_path(data_dir, "new_players"),
        registry_path,
    )
    prediction_dfs = concurrently(
        spark, *(partial(score, new_folder(spark), run.run_id) for run in runs)
    )
    versioned_dfs = [
        scored_df.selectExpr(
            f"{version} AS version",
            "account_id",
            "CAST(score_ts AS DATE) AS batch_date",
            "run_id",
            f"{typed_literal(run.n_train, 'BIGINT')} AS n_train",
            f"{typed_literal(run.data_start, 'DATE')} AS data_start",
            f"{typed_literal(run.data_end, 'DATE')} AS data_end",
            f"{typed_literal(run.auc_roc, 'DOUBLE')} AS benchmark_auc",
            *(f"feature_{name}" for name in MONITORED_FEATURES),
            "score",
        )
        for version, (run, scored_df) in enumerate(zip(runs, prediction_dfs), start=1)
    ]
    return reduce(DataFrame.union, versioned_dfs)


def backtest_model_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts from 2023 onward with a model trained on earlier years and report accuracy decay per cohort."""
    return studies.backtest_model(
        spark, inputs.get_activity_path(data_dir), new_folder(spark), BACKTEST_CUTOFF
    )


def logistic_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression for quick churn and return its coefficients."""
    return quick_churn_coefficients(inputs.accounts(spark, data_dir).rows)


def compare_churn_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation scores for boosted trees, a random forest and a logistic regression."""
    return studies.compare_models(
        spark, inputs.get_activity_path(data_dir), new_folder(spark)
    )


def trajectory_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current player's probability of being inactive for the next three months."""
    return studies.fit_trajectory_model(
        spark, inputs.get_activity_path(data_dir), new_folder(spark)
    )


def validate_segment_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each segment config, plus the active segments that have no config."""
    configs_df = read_table(spark, data_dir, "segment_config")
    return validation.compute_config_coverage(
        configs_df, inputs.read_raw_activity(spark, data_dir)
    )


def train_segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model for each configured segment and return its training data summary and metrics."""
    activity_path = inputs.get_activity_path(data_dir)
    configs_path = get_table_path(data_dir, "segment_config")
    return training.train_segment_models(
        spark, activity_path, configs_path, new_folder(spark), "initial"
    ).drop("run_id")


def retrain_flagged_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the segments flagged by monitoring and return every segment's model version before and after."""
    predictions_path, reference_path, runs_path, configs_path = (
        get_table_path(data_dir, name)
        for name in ("predictions", "ref_sample", "model_runs", "segment_config")
    )
    control_path = new_folder(spark)
    registry_path = new_folder(spark)
    concurrently(
        spark,
        lambda: monitoring.update_control_table(
            spark,
            predictions_path,
            reference_path,
            runs_path,
            control_path,
            inputs.SNAPSHOT,
        ),
        lambda: training.import_model_runs(spark, runs_path, registry_path),
    )
    return training.retrain_flagged_segments(
        spark,
        inputs.get_activity_path(data_dir),
        configs_path,
        control_path,
        registry_path,
    )


def cluster_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar segments and return each segment's profile and cluster assignment."""
    return clustering.cluster_profiles(
        clustering.segment_profiles(inputs.accounts(spark, data_dir).rows)
    )


def pooled_segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each configured segment's accounts with its own model or one pooled across similar segments."""
    configs_path = get_table_path(data_dir, "segment_config")
    return studies.fit_pooled_models(
        spark, inputs.get_activity_path(data_dir), configs_path, new_folder(spark)
    )
