"""Model versions, read from the metadata of past training runs."""

from pyspark.sql import DataFrame

from lapsewise.frames import aggregate
from lapsewise.functions.documents import member, parse_json_object
from lapsewise.functions.numbers import exceeds, is_probability
from lapsewise.functions.sql import quote_columns
from lapsewise.operators.accuracy import accuracy, filter_valid_predictions
from lapsewise.operators.health import HealthThresholds
from lapsewise.schemas import SEGMENT_KEY

# Schemas of a run's two JSON documents, mapping each field path to its SQL type.
METRICS_SCHEMA = {
    "auc_roc": "double",
    "auc_pr": "double",
    "brier": "double",
    "n_train": "bigint",
}
META_SCHEMA = {
    "numeric_cols": "array<string>",
    "categorical_cols": "array<string>",
    "xgb_params.max_depth": "int",
    "xgb_params.n_estimators": "int",
    "xgb_params.learning_rate": "double",
}

_IS_USABLE = is_probability("auc_roc")


def parse_runs(runs: DataFrame) -> DataFrame:
    """Flatten both JSON documents into their declared fields; missing or mistyped fields become null."""
    passthrough_cols = ("run_id", *SEGMENT_KEY, "trained_at", "data_start", "data_end")
    field_exprs = [
        f"{member(document, path, data_type)} AS {path.rpartition('.')[2]}"
        for document, schema in (("metrics", METRICS_SCHEMA), ("meta", META_SCHEMA))
        for path, data_type in schema.items()
    ]
    parsed = runs.selectExpr(
        *passthrough_cols,
        f"{parse_json_object('metrics_json')} AS metrics",
        f"{parse_json_object('meta_json')} AS meta",
    )
    return parsed.selectExpr(*passthrough_cols, *field_exprs)


def get_usable_runs(runs: DataFrame) -> DataFrame:
    """Return the parsed runs that have a training benchmark, i.e. an `auc_roc` in [0, 1]."""
    return parse_runs(runs).filter(_IS_USABLE)


def get_unusable_runs(runs: DataFrame) -> DataFrame:
    """Return the runs without a training benchmark, with a `reason` column. These runs are never served."""
    reason_expr = """CASE
        WHEN metrics_json IS NULL THEN 'no metrics'
        WHEN metrics IS NULL THEN 'malformed JSON'
        WHEN auc_roc IS NULL THEN 'no numeric auc_roc'
        ELSE 'auc_roc outside 0..1'
    END AS reason"""
    return (
        runs.selectExpr("*", f"{parse_json_object('metrics_json')} AS metrics")
        .selectExpr("*", f"{member('metrics', 'auc_roc', 'double')} AS auc_roc")
        .filter(f"{_IS_USABLE} IS NOT TRUE")
        .selectExpr("run_id", *SEGMENT_KEY, "trained_at", reason_expr)
    )


def get_current_versions(runs: DataFrame) -> DataFrame:
    """Return each segment's latest usable run and its `versions` count. A null segment means all segments."""
    usable_runs = get_usable_runs(runs)
    non_key_cols = quote_columns(
        name for name in usable_runs.columns if name not in SEGMENT_KEY
    )
    latest_expr = (
        f"max_by(struct({non_key_cols}), struct(trained_at, run_id)) AS latest"
    )
    latest_runs = aggregate(
        usable_runs, SEGMENT_KEY, latest_expr, "count(*) AS versions"
    )
    return latest_runs.selectExpr(*SEGMENT_KEY, "versions", "latest.*")


def compute_serving_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute each run's accuracy on valid labeled predictions, with their first and last score timestamps."""
    scoring_periods = aggregate(
        filter_valid_predictions(predictions),
        ["run_id"],
        "min(score_ts) AS first_scored",
        "max(score_ts) AS last_scored",
    )
    return accuracy(predictions, ["run_id"]).join(scoring_periods, "run_id")


def compute_version_accuracy(
    predictions: DataFrame,
    runs: DataFrame,
    max_auc_drop: float = HealthThresholds.auc_drop,
) -> DataFrame:
    """Compare each run's serving AUC with its training benchmark; `degraded` flags a drop above `max_auc_drop`."""
    benchmarks = get_usable_runs(runs).selectExpr("run_id", "auc_roc AS benchmark_auc")
    joined = compute_serving_accuracy(predictions).join(benchmarks, "run_id", "left")
    return joined.selectExpr(
        "run_id",
        "n_records",
        "first_scored",
        "last_scored",
        "auc_roc",
        "auc_pr",
        "brier",
        "benchmark_auc",
        f"{exceeds('benchmark_auc - auc_roc', max_auc_drop)} AS degraded",
    )
