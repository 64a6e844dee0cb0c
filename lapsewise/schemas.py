"""Input table schemas and schema validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING, BINARY = StringType(), BinaryType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

ACCOUNT_MONTH_KEY = ("account_id", "activity_month")
SEGMENT_KEY = ("partner_id", "state")
AMOUNT_COLUMNS = ("total_deposit", "total_handle", "total_ngr")
CAPPED_AMOUNT_COLUMNS = ("total_deposit", "total_handle")
MONITORED_FEATURES = ("total_deposit_log", "total_handle_log", "abs_ngr_log")
NUMERIC_FEATURES = (*MONITORED_FEATURES, "has_deposit", "has_handle")
CATEGORICAL_FEATURES = ("brand_id", "ben_login_id", "player_reg_product")
TARGET_COLUMN = "quick_churn"


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_SEGMENT_FIELDS = dict.fromkeys(SEGMENT_KEY, STRING)
_AMOUNT_FIELDS = dict.fromkeys(AMOUNT_COLUMNS, DOUBLE)
_CATEGORICAL_FIELDS = dict.fromkeys(CATEGORICAL_FEATURES, STRING)
_ACTIVITY_FIELDS = {
    "account_id": BIGINT,
    "activity_month": DATE,
    **_CATEGORICAL_FIELDS,
    "reg_date": DATE,
    "ftd_date": DATE,
    "qp_date": DATE,
    **_AMOUNT_FIELDS,
    **_SEGMENT_FIELDS,
}

ACTIVITY_SCHEMA = _schema(**_ACTIVITY_FIELDS)
CLEANED_ACTIVITY_SCHEMA = _schema(
    **_ACTIVITY_FIELDS, activity_frequency=INT, months_active=INT
)
ACTIVITY_FEED_SCHEMA = _schema(record_id=BIGINT, sent_at=TIMESTAMP, **_ACTIVITY_FIELDS)
WORKBOOKS_SCHEMA = _schema(file_id=BIGINT, file_name=STRING, content=BINARY)
NEW_PLAYERS_SCHEMA = _schema(
    account_id=BIGINT,
    batch_date=DATE,
    **_SEGMENT_FIELDS,
    **_CATEGORICAL_FIELDS,
    **_AMOUNT_FIELDS,
)
PREDICTIONS_SCHEMA = _schema(
    account_id=BIGINT,
    **_SEGMENT_FIELDS,
    score_ts=TIMESTAMP,
    score=DOUBLE,
    label=INT,
    **{f"feature_{name}": DOUBLE for name in MONITORED_FEATURES},
    run_id=BIGINT,
)
DAILY_SCORES_SCHEMA = _schema(
    score_date=DATE,
    partner_id=STRING,
    account_id=BIGINT,
    score_ts=TIMESTAMP,
    churn_prob=DOUBLE,
)
NIGHTLY_SCORES_SCHEMA = _schema(
    account_id=BIGINT,
    batch_date=DATE,
    **_SEGMENT_FIELDS,
    model_scope=STRING,
    score=DOUBLE,
)
SEGMENT_CORRECTIONS_SCHEMA = _schema(
    **_SEGMENT_FIELDS,
    run_id=BIGINT,
    correction=ArrayType(_schema(start=DOUBLE, value=DOUBLE)),
)
DRIFT_REFERENCE_SCHEMA = _schema(feature=STRING, value=DOUBLE)
REFERENCE_FILES_SCHEMA = _schema(file_id=BIGINT, ref_bucket=STRING, content=STRING)
SEGMENT_CONFIG_SCHEMA = _schema(
    **_SEGMENT_FIELDS, train_query=STRING, target_col=STRING, ref_bucket=STRING
)
MODEL_RUNS_SCHEMA = _schema(
    run_id=BIGINT,
    **_SEGMENT_FIELDS,
    trained_at=TIMESTAMP,
    data_start=DATE,
    data_end=DATE,
    meta_json=STRING,
    metrics_json=STRING,
)
METRICS_LOG_SCHEMA = _schema(
    snapshot=DATE,
    window_days=INT,
    auc_roc=DOUBLE,
    auc_pr=DOUBLE,
    brier=DOUBLE,
    ece=DOUBLE,
    psi_total_deposit_log=DOUBLE,
    n_records=BIGINT,
)

TABLE_SCHEMAS = {
    "player_activity": ACTIVITY_SCHEMA,
    "activity_feed": ACTIVITY_FEED_SCHEMA,
    "activity_workbooks": WORKBOOKS_SCHEMA,
    "new_players": NEW_PLAYERS_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "ref_sample": DRIFT_REFERENCE_SCHEMA,
    "reference_files": REFERENCE_FILES_SCHEMA,
    "segment_config": SEGMENT_CONFIG_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "metrics_history": StructType(
        [field for field in METRICS_LOG_SCHEMA if field.name != "ece"]
    ),
}

# Optional columns are filled with nulls when missing: a single-operator export has no segment columns, and a
# model may log only the deposit feature.
_OPTIONAL_COLUMNS = {
    ACTIVITY_SCHEMA: SEGMENT_KEY,
    CLEANED_ACTIVITY_SCHEMA: SEGMENT_KEY,
    PREDICTIONS_SCHEMA: ("feature_total_handle_log", "feature_abs_ngr_log", "run_id"),
}

# For each declared type, the source types that other writers commonly use and that cast to it predictably.
_CONVERTIBLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint", "bigint"},
    "double": {"tinyint", "smallint", "int", "bigint", "float", "decimal"},
    "string": {"tinyint", "smallint", "int", "bigint", "boolean"},
    "date": {"timestamp", "timestamp_ntz"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a `SchemaError` listing any of `columns` that are missing from `df`."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise SchemaError(f"Required columns are absent: {', '.join(missing_columns)}")


def find_date_column(scores_df: DataFrame) -> str | None:
    """Return the date column Spark can use for partition pruning or data skipping, or None if there is none."""
    if {"date", "partner"} <= set(scores_df.columns):
        return "date"
    return "score_date" if "score_date" in scores_df.columns else None


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate `df` against `schema` and cast compatible types to the declared ones. Extra columns pass through.

    `account_id` is only used in comparisons, so any other atomic type is accepted without a cast.
    """
    if missing_optional := [
        name for name in _OPTIONAL_COLUMNS.get(schema, ()) if name not in df.columns
    ]:
        df = df.withColumns(
            {name: lit(None).cast(schema[name].dataType) for name in missing_optional}
        )
    require_columns(df, schema.names)
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    required_casts = {
        name: dtype
        for name, dtype in expected_types.items()
        if actual_types[name] != dtype
    }
    if (
        "account_id" in required_casts
        and actual_types["account_id"] not in _CONVERTIBLE_TYPES["bigint"]
    ):
        if isinstance(df.schema["account_id"].dataType, AtomicType):
            del required_casts["account_id"]
    type_errors = [
        f"{name} is {actual_types[name]}, not {dtype}"
        for name, dtype in required_casts.items()
        if actual_types[name].partition("(")[0] not in _CONVERTIBLE_TYPES.get(dtype, ())
    ]
    if type_errors:
        raise SchemaError(f"Columns have the wrong type: {'; '.join(type_errors)}")
    if not required_casts:
        return df
    return df.withColumns(
        {name: df[name].cast(dtype) for name, dtype in required_casts.items()}
    )
