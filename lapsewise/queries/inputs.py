"""Shared helpers that read or build query inputs from a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators.features import TrainingAccounts
from lapsewise.plans import preparation, training
from lapsewise.sources.tables import read_table, get_table_path
from lapsewise.workspace import new_folder

# As-of date on which the monitoring queries evaluate production scores.
SNAPSHOT = dt.date(2024, 4, 15)


def get_activity_path(data_dir: str) -> str:
    return get_table_path(data_dir, "player_activity")


def read_raw_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_activity")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.read_lifetimes(spark, get_activity_path(data_dir))


def accounts(spark: SparkSession, data_dir: str) -> TrainingAccounts:
    return preparation.read_accounts(spark, get_activity_path(data_dir))


def build_cleaned_table(spark: SparkSession, data_dir: str) -> str:
    """Write the cleaned table and return its path."""
    path = new_folder(spark)
    preparation.clean_table(spark, get_activity_path(data_dir), path)
    return path


def build_feature_table(spark: SparkSession, data_dir: str) -> str:
    """Write the classifier's training table and return its path."""
    path = new_folder(spark)
    preparation.write_feature_table(spark, get_activity_path(data_dir), path)
    return path


def build_published_model(spark: SparkSession, data_dir: str) -> str:
    """Train and publish the global model, and return its directory."""
    model_dir = new_folder(spark)
    training.train_and_publish(spark, build_feature_table(spark, data_dir), model_dir)
    return model_dir
