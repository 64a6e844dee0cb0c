"""Data preparation jobs that build the cleaned, lifetime and feature tables from uploads and raw exports."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import cleaning, encoding, profiling
from lapsewise.operators.capping import Caps
from lapsewise.operators.cleaning import CleanedActivity
from lapsewise.operators.features import (
    FEATURE_TABLE_COLUMNS,
    TrainingAccounts,
    training_accounts,
)
from lapsewise.operators.lifetimes import build_account_lifetimes, preview_labels
from lapsewise.operators.survival import compute_kaplan_meier
from lapsewise.plans.reports import collect_records, write_report
from lapsewise.schemas import ACTIVITY_SCHEMA, CLEANED_ACTIVITY_SCHEMA
from lapsewise.sources import workbooks
from lapsewise.sources.files import FileSystem, read_json, write_json
from lapsewise.sources.tables import open_table, write_lines, write_parquet
from lapsewise.workspace import concurrently

# Parquet readers ignore files whose names start with an underscore.
CAPS_FILE = "_amount_caps.json"


def write_with_caps(df: DataFrame, caps: Caps, path: str) -> DataFrame:
    """Overwrite a table of capped amounts, with a sidecar file of the caps that models must reapply when scoring."""
    spark = df.sparkSession
    with FileSystem(spark, path).replacing(path) as target_path:
        df.write.parquet(target_path, compression="snappy")
        write_json(spark, f"{target_path}/{CAPS_FILE}", caps)
    return spark.read.schema(df.schema).parquet(path)


def read_caps(spark: SparkSession, path: str) -> Caps:
    """Read the caps stored with a table, or return an empty dict if it has no caps file."""
    caps_path = f"{path}/{CAPS_FILE}"
    return (
        read_json(spark, caps_path) if FileSystem(spark, path).exists(caps_path) else {}
    )


def read_cleaned(spark: SparkSession, path: str) -> CleanedActivity:
    """Read a table written by `clean_table`, along with its caps."""
    return CleanedActivity(
        open_table(spark, path, CLEANED_ACTIVITY_SCHEMA), read_caps(spark, path)
    )


def read_accounts(spark: SparkSession, activity_path: str) -> TrainingAccounts:
    """Read a raw export and return its accounts with their labels and first-month features."""
    return training_accounts(open_table(spark, activity_path, ACTIVITY_SCHEMA))


def read_lifetimes(spark: SparkSession, activity_path: str) -> DataFrame:
    """Read a raw export and return its account lifetimes."""
    return build_account_lifetimes(
        cleaning.tenured_rows(open_table(spark, activity_path, ACTIVITY_SCHEMA))
    )


def ingest_workbooks(
    spark: SparkSession, uploads_path: str, output_dir: str
) -> DataFrame:
    """Load uploaded workbooks into the `activity` table, listing unreadable files in `rejected_files`."""
    activity, rejected_files = workbooks.ingest(
        workbooks.read_uploads(spark, uploads_path)
    )
    stored_activity, _ = concurrently(
        spark,
        lambda: write_parquet(activity, f"{output_dir}/activity"),
        lambda: write_parquet(rejected_files, f"{output_dir}/rejected_files"),
    )
    return stored_activity


def clean_table(
    spark: SparkSession, activity_path: str, cleaned_path: str
) -> DataFrame:
    """Clean a raw export and overwrite the cleaned table."""
    return write_with_caps(
        *cleaning.clean_activity(open_table(spark, activity_path, ACTIVITY_SCHEMA)),
        cleaned_path,
    )


def prepare_from_workbooks(
    spark: SparkSession, uploads_path: str, output_dir: str
) -> DataFrame:
    """Build the `cleaned` table from uploaded workbooks, and write a data profile, the caps and the retention curve."""
    activity, rejected_files = workbooks.ingest(
        workbooks.read_uploads(spark, uploads_path)
    )
    raw = activity.drop("file_id", "row_no")

    def clean_and_write() -> DataFrame:
        result = cleaning.clean_activity(raw)
        cleaned = write_with_caps(*result, f"{output_dir}/cleaned")
        write_report(spark, output_dir, "amount_caps", result.caps)
        write_parquet(
            compute_kaplan_meier(build_account_lifetimes(cleaned)),
            f"{output_dir}/retention_curve",
        )
        return cleaned

    return concurrently(
        spark,
        clean_and_write,
        lambda: write_parquet(rejected_files, f"{output_dir}/rejected_files"),
        lambda: write_report(
            spark,
            output_dir,
            "raw_profile",
            collect_records(profiling.compute_overview(raw))[0],
        ),
    )[0]


def profile_export(
    spark: SparkSession, activity_path: str, output_dir: str
) -> DataFrame:
    """Report a raw export's schema, and return an overview of its size, duplicates, accounts and months."""
    raw = open_table(spark, activity_path, ACTIVITY_SCHEMA)
    write_report(spark, output_dir, "column_types", dict(raw.dtypes))
    return profiling.compute_overview(raw)


def list_unfunded_players(
    spark: SparkSession, activity_path: str, output_dir: str
) -> DataFrame:
    """Write players who wagered but never deposited to the `accounts` table, and report their count."""
    uncapped = cleaning.uncapped_rows(open_table(spark, activity_path, ACTIVITY_SCHEMA))
    players = write_parquet(
        profiling.wagered_without_deposit(uncapped), f"{output_dir}/accounts"
    )
    write_report(
        spark, output_dir, "wagered_without_deposit", {"accounts": players.count()}
    )
    return players


def derive_lifetimes(
    spark: SparkSession, activity_path: str, output_dir: str
) -> DataFrame:
    """Derive every account's lifetime and labels, and write a preview report of the first accounts."""
    lifetimes = read_lifetimes(spark, activity_path)
    write_report(
        spark, output_dir, "label_preview", collect_records(preview_labels(lifetimes))
    )
    return lifetimes


def write_feature_table(
    spark: SparkSession, activity_path: str, features_path: str
) -> DataFrame:
    """Overwrite the classifier's training table with every account's first-month features and label."""
    accounts, caps = read_accounts(spark, activity_path)
    return write_with_caps(
        accounts.selectExpr(*FEATURE_TABLE_COLUMNS), caps, features_path
    )


def list_model_inputs(
    spark: SparkSession, activity_path: str, names_path: str
) -> DataFrame:
    """Fit the one-hot encoding on all accounts, and write the ordered feature names as text."""
    features = encoding.feature_list(read_accounts(spark, activity_path).rows)
    write_lines(encoding.feature_names(features), names_path)
    return features
