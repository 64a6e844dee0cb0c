"""Streaming jobs for scoring and model monitoring."""

from fractions import Fraction

from pyspark.sql import DataFrame

from lapsewise.frames import aggregate, summarize, with_known
from lapsewise.functions.dates import week_start
from lapsewise.functions.numbers import exceeds, is_finite, predicted_label
from lapsewise.functions.sql import literal, typed_literal
from lapsewise.models.classifier import ChurnClassifier
from lapsewise.models.recalibration import apply_segment_calibrators
from lapsewise.operators.drift import DRIFT_BINS, DRIFT_THRESHOLD, compute_divergences
from lapsewise.operators.health import (
    PRIMARY_DRIFT_FEATURE,
    WINDOW_DAYS,
    explode_weekly_windows,
)
from lapsewise.operators.ranks import compute_exact_quantiles
from lapsewise.operators.scores import get_latest_scores
from lapsewise.operators.validation import SCORING_KEY, validate_player_rows
from lapsewise.schemas import SEGMENT_KEY, SEGMENT_CORRECTIONS_SCHEMA
from lapsewise.sources.score_store import (
    PARTITION_SCHEMA,
    read_published,
    repartition_for_write,
    with_partition_columns,
)
from lapsewise.sources.tables import open_table
from lapsewise.streaming.runtime import append_stream, upsert_stream
from lapsewise.workspace import concurrently


def score_player_stream(
    players_df: DataFrame,
    model_dir: str,
    job_dir: str,
    corrections_path: str | None = None,
) -> DataFrame:
    """Score valid rows into `scores`, partitioned by date and partner, and write invalid rows to `quarantine`.

    If `corrections_path` is set, also add a `calibrated_score` using the corrections for each row's segment and this model run.
    """
    spark = players_df.sparkSession
    validated_df = validate_player_rows(players_df)
    valid_df = repartition_for_write(
        validated_df.filter("status = 'ok'"), "batch_date", "partner_id"
    )
    model = ChurnClassifier.load(spark, model_dir)
    scores_df = model.score_players(valid_df).select(
        *SCORING_KEY, *SEGMENT_KEY, "score"
    )
    if corrections_path:
        corrections_df = open_table(spark, corrections_path, SEGMENT_CORRECTIONS_SCHEMA)
        scores_df = apply_segment_calibrators(
            scores_df,
            corrections_df.filter(f"run_id = {literal(model.run_id)}").drop("run_id"),
        )
    scores_path, _ = concurrently(
        spark,
        lambda: append_stream(
            with_partition_columns(scores_df, "batch_date"),
            job_dir,
            "scores",
            PARTITION_SCHEMA.names,
        ),
        lambda: append_stream(
            validated_df.filter("status != 'ok'"), job_dir, "quarantine"
        ),
    )
    return read_published(spark, scores_path, scores_df.schema)


def maintain_latest_scores(predictions_df: DataFrame, job_dir: str) -> DataFrame:
    """Upsert the latest valid score for each account."""
    return upsert_stream(get_latest_scores(predictions_df), ["account_id"], job_dir)


def maintain_rolling_health(
    predictions_df: DataFrame, job_dir: str, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Upsert each partner's error and calibration metrics over the trailing window of each Monday snapshot."""
    keys = ["snapshot", "partner_id"]
    windowed_df = explode_weekly_windows(
        with_known(predictions_df, ["partner_id"]), window_days
    )
    health_df = aggregate(
        windowed_df,
        keys,
        "count(*) AS n_records",
        "avg(score) AS mean_score",
        "avg(label) AS mean_label",
        "avg(pow(score - label, 2)) AS brier",
        f"avg(int({predicted_label('score')} = label)) AS accuracy",
    )
    return upsert_stream(health_df, keys, job_dir)


def maintain_weekly_drift(
    predictions_df: DataFrame,
    reference_df: DataFrame,
    job_dir: str,
    feature: str = PRIMARY_DRIFT_FEATURE,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Upsert each partner's weekly drift for one feature. Labels are not required.

    The bin edges are the deciles of the reference sample only, so the state for each week is ten counts.
    Changing the reference therefore requires a new `job_dir`.
    """
    sample_df = reference_df.filter(
        f"feature = {literal(feature)} AND {is_finite('value')}"
    )
    deciles = [Fraction(i, DRIFT_BINS) for i in range(1, DRIFT_BINS)]
    reference_count, bin_edges = compute_exact_quantiles(
        sample_df, [], deciles
    ).collect()[0]
    cumulative_counts_expr = f"array({', '.join(f'count_if(value < {literal(edge)})' for edge in bin_edges)})"

    keys = ["week_start", "partner_id"]
    values_df = with_known(predictions_df, ["partner_id"]).selectExpr(
        f"{week_start('CAST(score_ts AS DATE)')} AS week_start",
        "partner_id",
        f"feature_{feature} AS value",
    )
    counts_df = aggregate(
        values_df.filter(is_finite("value")),
        keys,
        "count(*) AS n_current",
        f"{cumulative_counts_expr} AS current_below",
    ).selectExpr(
        "*",
        f"{reference_count}L AS n_reference",
        f"{typed_literal(summarize(sample_df, cumulative_counts_expr)[0], 'ARRAY<BIGINT>')} AS reference_below",
    )
    drift_df = compute_divergences(counts_df, keys).selectExpr(
        *keys, "n_current", "kl", f"{exceeds('kl', threshold)} AS drifted"
    )
    return upsert_stream(drift_df, keys, job_dir)
