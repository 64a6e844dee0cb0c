"""Experiments with alternatives to the production models, each evaluated on held-out accounts."""

import datetime as dt
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from lapsewise.models import (
    backtest,
    comparison,
    pooling,
    survival_boosting,
    trajectory,
)
from lapsewise.operators import cleaning
from lapsewise.operators.accuracy import accuracy, overall_accuracy
from lapsewise.operators.splits import with_holdout
from lapsewise.operators.survival import fit_survival_curve
from lapsewise.operators.validation import get_valid_configs
from lapsewise.plans.preparation import read_accounts
from lapsewise.plans.reports import collect_records, write_report
from lapsewise.schemas import ACTIVITY_SCHEMA, SEGMENT_CONFIG_SCHEMA, TARGET_COLUMN
from lapsewise.sources.tables import open_table
from lapsewise.workspace import concurrently, materialize


def compare_models(
    spark: SparkSession, activity_path: str, output_dir: str
) -> DataFrame:
    """Cross-validate three classifier types and report per-fold metrics and the best model by mean AUC-ROC."""
    scores_df = materialize(
        comparison.cross_validated_scores(read_accounts(spark, activity_path).rows)
    )
    fold_metrics = sorted(
        collect_records(comparison.fold_metrics(scores_df)),
        key=lambda row: (row["model"], row["fold"]),
    )
    folds_with_auc = [row for row in fold_metrics if row["auc_roc"] is not None]
    mean_auc_by_model = {
        model: fmean(row["auc_roc"] for row in folds_with_auc if row["model"] == model)
        for model in dict.fromkeys(row["model"] for row in folds_with_auc)
    }
    summary = {
        "best_model": max(mean_auc_by_model, key=mean_auc_by_model.get, default=None),
        "mean_auc_roc": mean_auc_by_model,
        "folds": fold_metrics,
    }
    write_report(spark, output_dir, "model_comparison", summary)
    return scores_df


def fit_individual_curves(
    spark: SparkSession, activity_path: str, output_dir: str
) -> DataFrame:
    """Predict a survival curve per account and report test Brier scores against the baseline."""
    accounts_df = with_holdout(read_accounts(spark, activity_path).rows, "event")
    train_df = accounts_df.filter("NOT is_test")
    hazard_model, baseline_curve = concurrently(
        spark,
        lambda: survival_boosting.fit_hazard(train_df),
        lambda: fit_survival_curve(train_df),
    )
    curves_df = survival_boosting.predict_survival_curves(
        accounts_df, hazard_model, ["account_id", "duration", "event", "is_test"]
    )
    brier_df = survival_boosting.brier_against_baseline(
        curves_df.filter("is_test"), baseline_curve
    )
    write_report(spark, output_dir, "test_brier_scores", collect_records(brier_df))
    return curves_df


def fit_trajectory_model(
    spark: SparkSession, activity_path: str, output_dir: str
) -> DataFrame:
    """Predict future inactivity from each active player's history and report test metrics."""
    cleaned_df = cleaning.with_scaled_columns(
        cleaning.tenured_rows(open_table(spark, activity_path, ACTIVITY_SCHEMA))
    )
    scores_df = materialize(trajectory.trajectory_scores(cleaned_df))
    test_df = scores_df.filter("is_test").selectExpr("score", "churned AS label")
    write_report(spark, output_dir, "test_metrics", overall_accuracy(test_df))
    return scores_df


def fit_pooled_models(
    spark: SparkSession,
    activity_path: str,
    config_path: str,
    output_dir: str,
    enough_accounts: int = pooling.MIN_TRAINING_ACCOUNTS,
) -> DataFrame:
    """Score small segments with models pooled across similar segments and report test metrics per model scope."""
    segments_df = get_valid_configs(
        open_table(spark, config_path, SEGMENT_CONFIG_SCHEMA)
    )
    accounts_df = read_accounts(spark, activity_path).rows
    scores_df = materialize(
        pooling.pooled_scores(accounts_df, segments_df, enough_accounts)
    )
    test_df = scores_df.filter("is_test").selectExpr(
        "model_scope", "score", f"{TARGET_COLUMN} AS label"
    )
    write_report(
        spark,
        output_dir,
        "test_metrics",
        collect_records(accuracy(test_df, ["model_scope"])),
    )
    return scores_df


def backtest_model(
    spark: SparkSession,
    activity_path: str,
    output_dir: str,
    cutoff: dt.date,
    params: dict | None = None,
) -> DataFrame:
    """Train on the activity before `cutoff`, score all later accounts, and report each mature cohort's metrics."""
    accounts_df, cohort_metrics_df = backtest.backtest(
        open_table(spark, activity_path, ACTIVITY_SCHEMA), cutoff, params
    )
    write_report(
        spark,
        output_dir,
        "cohort_metrics",
        collect_records(cohort_metrics_df.orderBy("first_month")),
    )
    return accounts_df
