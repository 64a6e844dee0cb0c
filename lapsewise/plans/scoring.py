"""Batch jobs that score new players and publish the scores."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewise.functions.numbers import predicted_label
from lapsewise.functions.sql import literal, typed_literal
from lapsewise.models.classifier import ChurnClassifier
from lapsewise.models.recalibration import IsotonicCalibrator, apply_segment_calibrators
from lapsewise.models.registry import ModelRegistry
from lapsewise.models.segments import score_by_segment
from lapsewise.operators.scores import (
    TOP_RISK_FRACTION,
    get_daily_scores,
    get_top_risk_accounts,
    get_unpublishable_scores,
)
from lapsewise.operators.validation import SCORING_KEY, validate_scoring_rows
from lapsewise.plans.maintenance import RETENTION_MONTHS, get_retention_cutoff
from lapsewise.schemas import (
    DAILY_SCORES_SCHEMA,
    MONITORED_FEATURES,
    NEW_PLAYERS_SCHEMA,
    NIGHTLY_SCORES_SCHEMA,
    PREDICTIONS_SCHEMA,
    SEGMENT_KEY,
    SEGMENT_CORRECTIONS_SCHEMA,
)
from lapsewise.sources.score_store import (
    archive_partitions_before,
    read_archive_dates,
    publish_date_partitions,
    read_published,
    list_date_partitions,
    with_score_date,
)
from lapsewise.sources.tables import open_table, write_csv, write_parquet
from lapsewise.workspace import concurrently

_OK, _REJECTED = "status = 'ok'", "status != 'ok'"
# Extra columns, apart from run_id, that scored rows need to match the predictions schema.
_PREDICTION_EXPRS = (
    "CAST(batch_date AS TIMESTAMP_NTZ) AS score_ts",
    "CAST(NULL AS INT) AS label",
    *(f"{name} AS feature_{name}" for name in MONITORED_FEATURES),
)


def validate_players(
    spark: SparkSession, players_path: str, output_dir: str
) -> DataFrame:
    """Validate the scoring input, write the `accepted` and `quarantine` tables, and return their union."""
    validated_df = validate_scoring_rows(
        open_table(spark, players_path, NEW_PLAYERS_SCHEMA)
    )
    accepted_df, quarantined_df = concurrently(
        spark,
        lambda: write_parquet(validated_df.filter(_OK), f"{output_dir}/accepted"),
        lambda: write_parquet(
            validated_df.filter(_REJECTED), f"{output_dir}/quarantine"
        ),
    )
    return accepted_df.union(quarantined_df)


def score_players(
    spark: SparkSession,
    players_path: str,
    model_dir: str,
    output_dir: str,
    correction_dir: str | None = None,
) -> DataFrame:
    """Score new players with a published model and write the `scores` table. Invalid rows go to `quarantine`.

    If `correction_dir` points to a saved calibrator, the table also includes `calibrated_score`.
    """
    model = ChurnClassifier.load(spark, model_dir)
    validated_df = validate_scoring_rows(
        open_table(spark, players_path, NEW_PLAYERS_SCHEMA)
    )
    scores_df = model.score_players(validated_df.filter(_OK)).selectExpr(
        *SCORING_KEY, *SEGMENT_KEY, "score", f"{predicted_label('score')} AS predicted"
    )
    if correction_dir:
        scores_df = IsotonicCalibrator.load(spark, correction_dir).apply(scores_df)
    return concurrently(
        spark,
        lambda: write_parquet(scores_df, f"{output_dir}/scores"),
        lambda: write_parquet(
            validated_df.filter(_REJECTED), f"{output_dir}/quarantine"
        ),
    )[0]


def score_with_run(
    spark: SparkSession,
    players_path: str,
    registry_path: str,
    output_dir: str,
    run_id: int | None = None,
) -> DataFrame:
    """Score new players with a registered global model (the latest by default) and write `predictions`.

    Invalid rows go to `quarantine`.
    """
    model = ModelRegistry(spark, registry_path).load_overall(run_id)
    validated_df = validate_scoring_rows(
        open_table(spark, players_path, NEW_PLAYERS_SCHEMA)
    )
    scores_df = model.score_players(validated_df.filter(_OK)).selectExpr(
        *SCORING_KEY,
        *SEGMENT_KEY,
        "score",
        *_PREDICTION_EXPRS,
        f"{model.run_id}L AS run_id",
    )
    write_parquet(validated_df.filter(_REJECTED), f"{output_dir}/quarantine")
    return write_parquet(
        scores_df.select(*PREDICTIONS_SCHEMA.names), f"{output_dir}/predictions"
    )


def score_night(
    spark: SparkSession,
    players_path: str,
    registry_path: str,
    output_dir: str,
    night: dt.date | None = None,
    corrections_path: str | None = None,
) -> None:
    """Score a night's new players with their segments' models, into `scores/date=.../partner=...`.

    Without `night`, all nights in the input are caught up in one pass. A night that is run again replaces
    its own folders, there and in `quarantine`, and no others. The stored rows also have the columns of
    predictions, so that monitoring can read them as they are. With the `corrections` of
    `recalibrate_flagged_segments`, they also get the `calibrated_score` for their segment and model version.
    """
    players_df = open_table(spark, players_path, NEW_PLAYERS_SCHEMA)
    validated_df = validate_scoring_rows(
        players_df.filter(f"batch_date = {literal(night)}") if night else players_df
    )
    scores_df = score_by_segment(
        validated_df.filter(_OK), ModelRegistry(spark, registry_path)
    ).selectExpr(*NIGHTLY_SCORES_SCHEMA.names, *_PREDICTION_EXPRS, "run_id")
    if corrections_path:
        scores_df = apply_segment_calibrators(
            scores_df, open_table(spark, corrections_path, SEGMENT_CORRECTIONS_SCHEMA)
        )
    _publish_scores_and_quarantine(
        scores_df, validated_df.filter(_REJECTED), "batch_date", output_dir, night
    )


def publish_scores(
    spark: SparkSession,
    predictions_path: str,
    output_dir: str,
    day: dt.date | None = None,
) -> None:
    """Publish one probability for each player and day into `scores/date=.../partner=...`.

    With `day`, only that date is published, or published again. Rows without a partner or a valid score
    go to `quarantine`.
    """
    predictions_df = with_score_date(
        open_table(spark, predictions_path, PREDICTIONS_SCHEMA)
    )
    if day:
        predictions_df = predictions_df.filter(f"score_date = {literal(day)}")
    _publish_scores_and_quarantine(
        get_daily_scores(predictions_df),
        get_unpublishable_scores(predictions_df),
        "score_date",
        output_dir,
        day,
    )


def _publish_scores_and_quarantine(
    scores_df: DataFrame,
    rejected_df: DataFrame,
    date_column: str,
    output_dir: str,
    day: dt.date | None,
) -> None:
    spark = scores_df.sparkSession
    partition_dates = [day] if day else []
    concurrently(
        spark,
        lambda: publish_date_partitions(
            scores_df, f"{output_dir}/scores", date_column, partition_dates
        ),
        lambda: publish_date_partitions(
            rejected_df,
            f"{output_dir}/quarantine",
            date_column,
            partition_dates,
            by_partner=False,
        ),
    )


def read_nightly_scores(
    spark: SparkSession,
    output_dir: str,
    night: dt.date | None = None,
    partner: str | None = None,
) -> DataFrame:
    """Read the output of `score_night`, optionally limited to the partitions of one date or partner."""
    return read_published(
        spark, f"{output_dir}/scores", NIGHTLY_SCORES_SCHEMA, night, partner
    )


def read_published_scores(
    spark: SparkSession,
    output_dir: str,
    day: dt.date | None = None,
    partner: str | None = None,
) -> DataFrame:
    """Read the output of `publish_scores`, optionally limited to the partitions of one date or partner."""
    return read_published(
        spark, f"{output_dir}/scores", DAILY_SCORES_SCHEMA, day, partner
    )


def export_riskiest_accounts(
    spark: SparkSession,
    scores_path: str,
    csv_path: str,
    share: float = TOP_RISK_FRACTION,
) -> DataFrame:
    """Export the highest-risk players per partner and day as CSV.

    `scores_path` can be any Parquet table of daily scores, such as a published store or one of its date partitions.
    """
    top_risk_df = get_top_risk_accounts(
        open_table(spark, scores_path, DAILY_SCORES_SCHEMA), share
    )
    write_csv(top_risk_df, csv_path)
    return top_risk_df


def run_daily_cycle(
    spark: SparkSession,
    predictions_path: str,
    output_dir: str,
    run_date: dt.date,
    months: int = RETENTION_MONTHS,
    publish_before: dt.date | None = None,
) -> None:
    """Publish new date partitions, export yesterday's highest-risk players, and archive expired partitions.

    Writes `scores`, `archive`, `quarantine` and `riskiest/<day>`. Dates on or after `publish_before` (default: the
    run date) are deferred to a later run. Live and archived dates are never rewritten, so the job is idempotent.
    """
    live_path, archive_path, quarantine_path = (
        f"{output_dir}/{name}" for name in ("scores", "archive", "quarantine")
    )
    predictions_df = with_score_date(
        open_table(spark, predictions_path, PREDICTIONS_SCHEMA)
    )
    date_col = col("score_date")

    def get_pending_predictions(*store_paths: str) -> DataFrame:
        existing_dates = [
            date for path in store_paths for date in list_date_partitions(spark, path)
        ]
        return predictions_df.filter(
            (date_col < (publish_before or run_date)) & ~date_col.isin(existing_dates)
        )

    publish_date_partitions(
        get_daily_scores(get_pending_predictions(live_path, archive_path)),
        live_path,
        "score_date",
    )
    publish_date_partitions(
        get_unpublishable_scores(get_pending_predictions(quarantine_path)),
        quarantine_path,
        "score_date",
        by_partner=False,
    )
    yesterday = run_date - dt.timedelta(1)
    if yesterday not in list_date_partitions(spark, archive_path):
        top_risk_df = get_top_risk_accounts(
            read_published_scores(spark, output_dir, yesterday)
        )
        write_csv(top_risk_df, f"{output_dir}/riskiest/{yesterday}")
    archive_partitions_before(
        spark, live_path, archive_path, get_retention_cutoff(run_date, months), run_date
    )


def read_tiered_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the live and archived scores of `run_daily_cycle`, adding each row's `tier` and `archived_on` run date."""
    archive_dates = read_archive_dates(spark, f"{output_dir}/archive")
    archive_map_expr = f"map_from_arrays({typed_literal(list(archive_dates), 'ARRAY<DATE>')}, {typed_literal(list(archive_dates.values()), 'ARRAY<DATE>')})"
    live_df = read_published_scores(spark, output_dir).selectExpr(
        "*", "'live' AS tier", "CAST(NULL AS DATE) AS archived_on"
    )
    archived_df = read_published(spark, f"{output_dir}/archive", DAILY_SCORES_SCHEMA)
    return live_df.union(
        archived_df.selectExpr("*", "'archive'", f"{archive_map_expr}[score_date]")
    )
