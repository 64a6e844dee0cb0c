"""Jobs that fit, evaluate and publish the survival curve and the quick-churn models."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsewise.frames import summarize
from lapsewise.functions.numbers import predicted_label
from lapsewise.functions.sql import literal, typed_literal
from lapsewise.models.boosting import TrainingError
from lapsewise.models.classifier import ChurnClassifier
from lapsewise.models.group_boosting import MAX_FIT_ROWS
from lapsewise.models.registry import ModelRegistry
from lapsewise.models.segments import train_segments
from lapsewise.operators import survival
from lapsewise.operators.accuracy import overall_accuracy, roc_curve
from lapsewise.operators.concordance import concordance
from lapsewise.operators.decisions import classification_report, confusion_matrix
from lapsewise.operators.encoding import feature_names
from lapsewise.operators.features import TrainingAccounts, first_month_accounts
from lapsewise.operators.lifetimes import build_account_lifetimes
from lapsewise.operators.splits import SEED, with_holdout
from lapsewise.operators.validation import get_valid_configs
from lapsewise.operators.versions import get_current_versions
from lapsewise.plans.monitoring import control_table
from lapsewise.plans.preparation import read_accounts, read_cleaned, read_caps
from lapsewise.plans.reports import collect_records, write_report
from lapsewise.schemas import (
    CATEGORICAL_FEATURES,
    MODEL_RUNS_SCHEMA,
    NUMERIC_FEATURES,
    SEGMENT_KEY,
    SEGMENT_CONFIG_SCHEMA,
    TARGET_COLUMN,
)
from lapsewise.sources.tables import open_table, write_csv, write_lines, write_parquet
from lapsewise.workspace import concurrently, materialize, stage


def fit_survival_baseline(
    spark: SparkSession, cleaned_path: str, curve_path: str, seed: int = SEED
) -> DataFrame:
    """Fit the Kaplan-Meier curve on 80% of accounts, evaluate it on the rest, and export it as a single CSV file.

    The concordance index scores each account by evaluating the curve at its observed duration. This leaks
    the outcome, so the value is a consistency check, not a measure of predictive performance.
    """
    accounts_df = with_holdout(
        build_account_lifetimes(read_cleaned(spark, cleaned_path).rows),
        "event",
        seed=seed,
    )
    test_df = accounts_df.filter("is_test")
    curve_df = materialize(
        survival.compute_kaplan_meier(accounts_df.filter("NOT is_test"), extend=True)
    )
    curve_rows = sorted(curve_df.collect())
    survival_probs = [row.survival_prob for row in curve_rows]
    export_df = curve_df.filter(f"month <= {survival.HORIZON_MONTHS}").select(
        "month", "survival_prob"
    )
    risk_df = test_df.selectExpr(
        "duration",
        "event",
        f"-({survival.survival_at_expr(survival_probs, 'duration')}) AS value",
    )
    brier_rows, concordance_row, _ = concurrently(
        spark,
        lambda: survival.compute_horizon_brier(test_df, survival_probs).collect(),
        lambda: concordance(risk_df).collect()[0],
        lambda: write_csv(
            export_df.coalesce(1).sortWithinPartitions("month"), curve_path
        ),
    )
    brier_by_horizon = {row.horizon: row.brier for row in brier_rows}
    monthly_brier = [
        brier_by_horizon.get(month) for month in range(survival.HORIZON_MONTHS + 1)
    ]
    return export_df.selectExpr(
        "*",
        f"{typed_literal(monthly_brier, 'ARRAY<DOUBLE>')}[month] AS brier",
        f"{typed_literal(concordance_row.concordance, 'DOUBLE')} AS concordance",
        f"{curve_rows[0].at_risk}L AS n_train",
        f"{concordance_row.accounts}L AS n_test",
    )


def evaluate_classifier(
    spark: SparkSession,
    cleaned_path: str,
    output_dir: str,
    params: dict | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Fit the classifier on 80% of accounts, evaluate it on the rest, and return every account's score.

    Writes `model`, `feature_names`, `roc_curve` and `holdout.json`.
    """
    cleaned_df, caps = read_cleaned(spark, cleaned_path)
    # Stage the features: splitting, fitting and scoring scan them six times, mostly for only a few columns.
    features_df = first_month_accounts(cleaned_df).select(
        "account_id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, TARGET_COLUMN
    )
    accounts_df = with_holdout(stage(features_df), TARGET_COLUMN, seed=seed)
    model = ChurnClassifier(params=params, amount_caps=caps).fit(
        accounts_df.filter("NOT is_test")
    )
    scores_df = materialize(
        model.score(accounts_df).select("account_id", TARGET_COLUMN, "is_test", "score")
    )
    test_df = scores_df.filter("is_test").selectExpr(
        "score", f"{TARGET_COLUMN} AS label"
    )
    metrics, confusion_counts, class_metrics, *_ = concurrently(
        spark,
        lambda: overall_accuracy(test_df),
        lambda: collect_records(confusion_matrix(test_df)),
        lambda: collect_records(classification_report(test_df)),
        lambda: write_parquet(roc_curve(test_df), f"{output_dir}/roc_curve"),
        lambda: write_lines(
            feature_names(model.encoding), f"{output_dir}/feature_names"
        ),
        lambda: model.save(f"{output_dir}/model"),
    )
    write_report(
        spark,
        output_dir,
        "holdout",
        {**metrics, "confusion_matrix": confusion_counts, "classes": class_metrics},
    )
    return scores_df.selectExpr("*", f"{predicted_label('score')} AS predicted")


def train_and_publish(
    spark: SparkSession,
    features_path: str,
    model_dir: str,
    target: str = TARGET_COLUMN,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
    params: dict | None = None,
) -> DataFrame:
    """Fit the classifier on all rows, publish it to `model_dir`, and return the rows with their `score`.

    The scores and the in-sample `metrics.json` are computed after reloading the model from `model_dir`.
    """
    features_df = spark.read.parquet(features_path)
    model = ChurnClassifier(
        numeric_cols, categorical_cols, params, read_caps(spark, features_path)
    )
    model.fit(features_df, target).save(model_dir)
    published_model = ChurnClassifier.load(spark, model_dir)
    write_report(
        spark,
        model_dir,
        "metrics",
        published_model.training_metrics(features_df, target),
    )
    return published_model.score(features_df)


def train_overall_model(
    spark: SparkSession,
    activity_path: str,
    registry_path: str,
    job: str,
    params: dict | None = None,
    *,
    earlier: Callable[[], object] = lambda: None,
    side_by_side: int = 1,
) -> DataFrame:
    """Clean a raw export, train and register the global (all-segment) model, and return all of its runs.

    `job` identifies the input batch; no new version is added if it already has a run. `earlier` is an upstream step,
    such as training on the previous batch, that runs concurrently and finishes before this model is registered.
    `side_by_side` is the number of concurrent fits sharing the cluster.
    """

    def fit_model() -> tuple[ChurnClassifier, DataFrame]:
        accounts = read_accounts(spark, activity_path)
        return _fit_global_model(accounts, params, side_by_side), accounts.rows

    registry = ModelRegistry(spark, registry_path)
    is_registered = registry.has_overall_run(job)
    _, fit_result = concurrently(
        spark, earlier, lambda: None if is_registered else fit_model()
    )
    if fit_result:
        registry.register_overall(*fit_result, job)
    return registry.overall_runs().select(*MODEL_RUNS_SCHEMA.names)


def _fit_global_model(
    accounts: TrainingAccounts, params: dict | None, side_by_side: int = 1
) -> ChurnClassifier:
    return ChurnClassifier(params=params, amount_caps=accounts.caps).fit(
        accounts.rows, side_by_side=side_by_side
    )


def _raise_on_failed_segments(results_df: DataFrame) -> DataFrame:
    """Raise `TrainingError` if any segment failed to fit. The successful segments are already registered by now."""
    materialized_df = materialize(results_df)
    if failed_count := materialized_df.filter("status = 'failed'").count():
        raise TrainingError(
            f"{failed_count} segments could not be fitted; running the job again retries only those."
        )
    return materialized_df


def import_model_runs(
    spark: SparkSession, runs_path: str, registry_path: str
) -> DataFrame:
    """Initialize a model registry from a table of historical runs. An existing registry is left unchanged."""
    registry = ModelRegistry(spark, registry_path)
    registry.import_history(open_table(spark, runs_path, MODEL_RUNS_SCHEMA))
    return registry.runs()


def train_segment_models(
    spark: SparkSession,
    activity_path: str,
    config_path: str,
    registry_path: str,
    job: str,
    params: dict | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Train, evaluate and register a model for every segment that the config table allows.

    A new `job` name creates a new version for every segment; reusing a name resumes an interrupted run. A
    segment with more than `max_fit_rows` accounts is fitted on a stratified sample of that size.
    """
    segments_df = get_valid_configs(
        open_table(spark, config_path, SEGMENT_CONFIG_SCHEMA)
    )
    accounts = read_accounts(spark, activity_path)
    registry = ModelRegistry(spark, registry_path)
    return _raise_on_failed_segments(
        train_segments(accounts, segments_df, registry, job, params, max_fit_rows)
    )


def train_all_models(
    spark: SparkSession,
    activity_path: str,
    config_path: str,
    registry_path: str,
    job: str,
    params: dict | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Train the segment models and the global model concurrently, cleaning the export only once."""
    segments_df = get_valid_configs(
        open_table(spark, config_path, SEGMENT_CONFIG_SCHEMA)
    )
    accounts = read_accounts(spark, activity_path)
    registry = ModelRegistry(spark, registry_path)
    is_registered = registry.has_overall_run(job)
    results_df, global_model = concurrently(
        spark,
        lambda: train_segments(
            accounts, segments_df, registry, job, params, max_fit_rows
        ),
        lambda: None if is_registered else _fit_global_model(accounts, params),
    )
    if global_model:
        registry.register_overall(global_model, accounts.rows, job)
    return _raise_on_failed_segments(results_df)


def retrain_flagged_segments(
    spark: SparkSession,
    activity_path: str,
    config_path: str,
    control_path: str,
    registry_path: str,
    params: dict | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Retrain the segments flagged in the control table's latest snapshot, at most once per snapshot."""
    control_df = control_table(spark, control_path).read()
    latest_snapshot, segments_df, accounts = concurrently(
        spark,
        lambda: summarize(control_df, "max(snapshot)")[0],
        lambda: materialize(
            get_valid_configs(open_table(spark, config_path, SEGMENT_CONFIG_SCHEMA))
        ),
        lambda: read_accounts(spark, activity_path),
    )
    job = f"retrain-{latest_snapshot}"
    registry = ModelRegistry(spark, registry_path)
    retrain_flags_df = control_df.filter(
        f"needs_retrain AND snapshot = {typed_literal(latest_snapshot, 'DATE')}"
    )
    flagged_segments_df = segments_df.join(
        retrain_flags_df, list(SEGMENT_KEY), "left_semi"
    )
    results_df = _raise_on_failed_segments(
        train_segments(
            accounts, flagged_segments_df, registry, job, params, max_fit_rows
        )
    )
    previous_versions_df = get_current_versions(
        registry.runs().filter(f"NOT job <=> {literal(job)}")
    )
    outcome_expr = "CASE WHEN status IS NULL THEN 'kept' WHEN status = 'trained' THEN 'retrained' ELSE 'skipped' END outcome"
    return (
        segments_df.join(results_df, list(SEGMENT_KEY), "left")
        .join(
            previous_versions_df.selectExpr(*SEGMENT_KEY, "run_id AS previous_run_id"),
            list(SEGMENT_KEY),
            "left",
        )
        .selectExpr(
            *SEGMENT_KEY,
            outcome_expr,
            "previous_run_id",
            "coalesce(run_id, previous_run_id) AS current_run_id",
            "IF(status = 'trained', n_train, NULL) AS n_train",
            "auc_roc",
            "brier",
        )
    )
