"""Evaluation queries over labelled predictions from all dates and the model versions that produced them."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import accuracy, decisions, labels, sketches, versions
from lapsewise.plans import monitoring
from lapsewise.queries import inputs
from lapsewise.schemas import SEGMENT_KEY
from lapsewise.sources.tables import read_table, get_table_path
from lapsewise.workspace import new_folder


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix at the 0.5 threshold."""
    return decisions.confusion_matrix(inputs.predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and F1 per class, plus accuracy and averages."""
    return decisions.classification_report(inputs.predictions(spark, data_dir))


def threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's true and false positives at every threshold."""
    return decisions.threshold_tradeoff(inputs.predictions(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC curve and its AUC."""
    return accuracy.roc_curve(inputs.predictions(spark, data_dir))


def approx_partner_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate AUC-ROC per partner."""
    return sketches.estimate_auc(inputs.predictions(spark, data_dir))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label coverage per partner and scoring month."""
    return labels.compute_label_coverage(
        inputs.predictions(spark, data_dir), inputs.lifetimes(spark, data_dir)
    )


def current_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's latest usable run with its training metrics."""
    current_versions_df = monitoring.review_model_runs(
        spark, get_table_path(data_dir, "model_runs"), new_folder(spark)
    )
    detail_cols = (
        *versions.METRICS_SCHEMA,
        "numeric_cols",
        "categorical_cols",
        "max_depth",
    )
    return current_versions_df.selectExpr(
        "run_id", *SEGMENT_KEY, "trained_at", "versions", *detail_cols
    )


def unusable_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that `current_model_versions` excludes as unusable, with the reason."""
    return versions.get_unusable_runs(read_table(spark, data_dir, "model_runs"))


def model_version_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version's production metrics with its training benchmark."""
    runs_df = read_table(spark, data_dir, "model_runs")
    return versions.compute_version_accuracy(
        inputs.predictions(spark, data_dir), runs_df
    )


def model_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable model card for each segment."""
    paths = [
        get_table_path(data_dir, name)
        for name in ("model_runs", "segment_config", "predictions")
    ]
    return monitoring.write_model_cards(spark, *paths, new_folder(spark))
