"""Training and scoring of one quick-churn model per segment (partner and state)."""

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame

from lapsewise.frames import aggregate, assign, lookup_side, summarize
from lapsewise.functions.numbers import clamp, zero_if_missing
from lapsewise.functions.sql import CUMULATIVE_FRAME, quote_columns, literal, over
from lapsewise.models.boosting import Inputs
from lapsewise.models.classifier import ChurnClassifier
from lapsewise.models.group_boosting import (
    MAX_FIT_ROWS,
    fit_boosters,
    fitting_errors,
    with_own_model_score,
)
from lapsewise.models.registry import ModelRegistry
from lapsewise.operators.accuracy import accuracy
from lapsewise.operators.features import TrainingAccounts, scoring_features
from lapsewise.operators.versions import parse_runs
from lapsewise.schemas import (
    CAPPED_AMOUNT_COLUMNS,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    SEGMENT_KEY,
    TARGET_COLUMN,
)
from lapsewise.sources.tables import write_parquet
from lapsewise.workspace import materialize, new_folder

log = logging.getLogger(__name__)

# Segments are trained and registered in batches (the `wave` column), so an interruption loses at most one batch.
# On average a batch has at least this many accounts and segments, so very large segments still train in parallel.
MAX_BATCH_ACCOUNTS = 50_000_000
MAX_BATCH_SEGMENTS = 16


def summarise_segments(accounts: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the size and date range of each segment's training data, and whether it is `trainable`."""
    counts = aggregate(
        accounts,
        SEGMENT_KEY,
        "count(*) AS n_train",
        f"sum({TARGET_COLUMN}) AS positives",
        "min(first_month) AS data_start",
        "max(last_month) AS data_end",
    )
    segment_counts = segments.select(*SEGMENT_KEY).join(
        counts, list(SEGMENT_KEY), "left"
    )
    return segment_counts.selectExpr(
        *SEGMENT_KEY,
        "coalesce(n_train, 0) AS n_train",
        "coalesce(positives, 0) AS positives",
        "data_start",
        "data_end",
        "coalesce(positives > 0 AND positives < n_train, false) AS trainable",
    )


def train_segments(
    accounts: TrainingAccounts,
    segments: DataFrame,
    registry: ModelRegistry,
    job: str,
    params: dict | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Train, evaluate and register a new model version for each segment that `job` has not completed yet.

    Returns each segment's `status`, training data summary, `run_id` and in-sample metrics. A segment whose
    fit fails gets the status `failed` and is retried when the job is rerun; other segments are unaffected.
    Each model is fitted on at most `max_fit_rows` of the segment's accounts and evaluated on all of them.
    """
    template = ChurnClassifier(params=params, amount_caps=accounts.caps)
    segment_stats = materialize(summarise_segments(accounts.rows, segments))
    pending = segment_stats.filter("trainable").join(
        registry.runs_of(job), list(SEGMENT_KEY), "left_anti"
    )
    # This unpartitioned window covers only the configured segments, not their accounts.
    window = over([], quote_columns(SEGMENT_KEY), CUMULATIVE_FRAME)
    accounts_before = f"sum(n_train) {window} - n_train"
    segments_before = f"row_number() {window} - 1"
    batch_plan = lookup_side(
        pending.selectExpr(
            "*",
            f"{registry.last_run_id()}L + row_number() {window} AS model_id",
            f"least(({accounts_before}) DIV {MAX_BATCH_ACCOUNTS}, ({segments_before}) DIV {MAX_BATCH_SEGMENTS}) AS wave",
        )
    )
    if batch_ids := summarize(batch_plan, "sort_array(collect_set(wave))")[0]:
        batched_accounts = accounts.rows.join(batch_plan, list(SEGMENT_KEY)).selectExpr(
            "wave",
            "model_id",
            "account_id",
            *NUMERIC_FEATURES,
            *CATEGORICAL_FEATURES,
            f"{TARGET_COLUMN} AS label",
        )
        train_df = write_parquet(
            batched_accounts, new_folder(segment_stats.sparkSession), ["wave"]
        )
        for batch_id in batch_ids:
            registry.register(
                _build_run_records(
                    train_df.filter(f"wave = {batch_id}"),
                    batch_plan,
                    template,
                    job,
                    max_fit_rows,
                )
            )

    run_columns = ("run_id", "auc_roc", "auc_pr", "brier")
    status_expr = """CASE WHEN run_id IS NOT NULL THEN 'trained' WHEN trainable THEN 'failed'
        WHEN n_train > 0 THEN 'one_class' ELSE 'no_data' END AS status"""
    completed_runs = parse_runs(registry.runs_of(job)).select(
        *SEGMENT_KEY, *run_columns
    )
    return segment_stats.join(completed_runs, list(SEGMENT_KEY), "left").selectExpr(
        *SEGMENT_KEY,
        status_expr,
        "n_train",
        "positives",
        "data_start",
        "data_end",
        *run_columns,
    )


def _build_run_records(
    train_df: DataFrame,
    batch_plan: DataFrame,
    template: ChurnClassifier,
    job: str,
    max_fit_rows: int,
) -> DataFrame:
    inputs = template.inputs
    results = materialize(
        fit_boosters(train_df, inputs, "label", template.params, max_fit_rows)
    )
    if errors := fitting_errors(results):
        log.error("These runs of job %s failed: %s", job, errors)
        train_df = train_df.filter(~train_df.model_id.isin(list(errors)))
    boosters = results.filter("error IS NULL")
    metrics = accuracy(
        with_own_model_score(train_df, boosters, inputs), ["model_id"]
    ).selectExpr(
        "model_id",
        "to_json(struct(auc_roc, auc_pr, brier, n_records AS n_train)) AS metrics_json",
    )
    return boosters.join(
        lookup_side(metrics.join(batch_plan, "model_id")), "model_id"
    ).selectExpr(
        "*",
        "model_id AS run_id",
        f"{literal(dt.datetime.now(dt.UTC).replace(tzinfo=None))} AS trained_at",
        f"{literal(json.dumps(template.metadata))} AS meta_json",
        f"{literal(job)} AS job",
    )


def score_by_segment(players: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Score new players with their segment's latest model, falling back to the global model if there is none.

    Amounts are capped with the selected model's training caps. `model_scope` and `run_id` identify that model.
    """
    global_model = registry.load_overall()
    routed = materialize(
        players.join(lookup_side(registry.serving_runs()), list(SEGMENT_KEY), "left")
    )
    cap_exprs = {
        name: clamp(zero_if_missing(name), high=f"amount_caps['{name}']")
        for name in CAPPED_AMOUNT_COLUMNS
    }
    capped = assign(routed.filter("model_id IS NOT NULL"), cap_exprs).drop(
        "amount_caps"
    )
    segment_scores = with_own_model_score(
        scoring_features(capped, {}), registry.boosters(), Inputs()
    )
    fallback_scores = global_model.score_players(
        routed.filter("model_id IS NULL").drop("amount_caps")
    )
    return segment_scores.unionByName(fallback_scores).selectExpr(
        "* EXCEPT (model_id)",
        "IF(model_id IS NULL, 'global', 'segment') AS model_scope",
        f"coalesce(model_id, {global_model.run_id}) AS run_id",
    )
