"""Queries for exact and approximate statistics of the activity table."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import cleaning, profiling, sketches
from lapsewise.plans import preparation
from lapsewise.queries import inputs
from lapsewise.workspace import new_folder


def activity_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw export's total and distinct row counts, account count and month range."""
    return preparation.profile_export(
        spark, inputs.get_activity_path(data_dir), new_folder(spark)
    )


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and infinite values in each raw column."""
    return profiling.count_missing_values(inputs.read_raw_activity(spark, data_dir))


def describe_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the raw amounts, with exact quartiles."""
    return profiling.describe_columns(inputs.read_raw_activity(spark, data_dir))


def active_months_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by number of active months."""
    return profiling.compute_active_months_distribution(
        cleaning.active_rows(inputs.read_raw_activity(spark, data_dir))
    )


def tenure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tenure summary statistics and the overall average time between active months."""
    return profiling.summarize_tenure(
        cleaning.uncapped_rows(inputs.read_raw_activity(spark, data_dir))
    )


def amount_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between deposits, handle and net revenue before capping."""
    return profiling.compute_correlations(
        cleaning.uncapped_rows(inputs.read_raw_activity(spark, data_dir))
    )


def wagered_without_deposit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players who placed bets but never deposited."""
    return preparation.list_unfunded_players(
        spark, inputs.get_activity_path(data_dir), new_folder(spark)
    )


def activity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the log amounts, tenure and activity."""
    return profiling.compute_activity_histograms(
        cleaning.active_rows(inputs.read_raw_activity(spark, data_dir))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each partner's amount quartiles and high-value player (whale) threshold."""
    return sketches.estimate_amount_quantiles(inputs.read_raw_activity(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each partner's distinct players per month and over a trailing three-month window."""
    return sketches.estimate_active_accounts(inputs.read_raw_activity(spark, data_dir))
