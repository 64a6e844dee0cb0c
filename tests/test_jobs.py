"""End-to-end tests of job output and idempotency on small tables."""

import datetime as dt
import json
import threading
from unittest.mock import Mock

import pytest

from lapsewise import schemas
from lapsewise.cli import JOBS, build_parser
from lapsewise.models import backtest
from lapsewise.operators import health
from lapsewise.operators.validation import (
    validate_scoring_rows,
    compute_config_coverage,
)
from lapsewise.plans import maintenance, preparation, scoring, training
from lapsewise.streaming.scores import score_player_stream
from tests.support import (
    INF,
    NAN,
    activity,
    make_df,
    month,
    parquet,
    make_prediction,
    collect_sorted_rows,
)
from tests.test_plans import get_executed_plan

SNAPSHOT_DATE = dt.date(2024, 4, 15)
BATCH_DATES = [dt.date(2024, 7, 1), dt.date(2024, 7, 2)]
SMALL_MODEL_PARAMS = {"n_estimators": 3}


def make_player(account_id, batch_date=BATCH_DATES[0], **overrides):
    return {
        "account_id": account_id,
        "batch_date": batch_date,
        "partner_id": "P",
        "state": "S",
        **overrides,
    }


@pytest.fixture(scope="module")
def paths(tmp_path_factory):
    """Write input tables for 40 accounts in two states. Even IDs are active again in June; odd IDs churn immediately."""
    input_dir = tmp_path_factory.mktemp("inputs")
    tables = {
        "player_activity": [
            activity(
                i, month(m), state="S" if i < 20 else "T", total_handle=50.0 - i % 2
            )
            for i in range(40)
            for m in ((1,) if i % 2 else (1, 6))
        ],
        "predictions": [
            make_prediction(0, "2024-02-15 00:00", 0.9),
            make_prediction(1, "2024-03-01 12:00", 0.1),
            make_prediction(1, "2024-03-01 12:00", 0.1),
            make_prediction(3, "2024-04-15 00:00", 0.5, label=0),
            make_prediction(5, "2024-04-15 00:01", 0.5, label=1),
            make_prediction(99, "2024-04-01 00:00", 0.5),
        ],
        "ref_sample": [("total_deposit_log", 1.0)] * 4,
        "model_runs": [
            dict(
                run_id=7,
                trained_at=dt.datetime(2024, 1, 1),
                metrics_json='{"auc_roc": 0.8}',
            )
        ],
        "segment_config": [
            ("P", state, "rows", "quick_churn", "bucket") for state in "ST"
        ],
        "new_players": [
            make_player(1),
            make_player(2, state=None),
            make_player(3, total_ngr=INF),
            make_player(1, BATCH_DATES[1], state="T"),
        ],
    }
    return {
        name: parquet(input_dir / f"{name}.parquet", rows, schemas.TABLE_SCHEMAS[name])
        for name, rows in tables.items()
    }


def test_window_bounds_are_inclusive_and_support_label_lag(spark, paths):
    labelled_df = spark.read.parquet(paths["predictions"]).fillna({"label": 0})
    assert collect_sorted_rows(
        health.get_labelled_window(labelled_df, SNAPSHOT_DATE), "account_id"
    ) == [(0,), (1,), (1,), (3,), (99,)]
    assert collect_sorted_rows(
        health.get_labelled_window(labelled_df, SNAPSHOT_DATE, 1, label_lag_days=14),
        "account_id",
    ) == [(99,)]
    weekly_counts = collect_sorted_rows(
        health.compute_weekly_metrics(labelled_df, window_days=3),
        "snapshot",
        "n_records",
    )
    assert weekly_counts == [
        (dt.date(2024, 3, 4), 2),
        (dt.date(2024, 4, 1), 1),
        (SNAPSHOT_DATE, 1),
    ]


def test_holdout_materializes_features_and_prunes_columns(
    spark, paths, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        training, "with_holdout", holdout_spy := Mock(wraps=training.with_holdout)
    )
    preparation.clean_table(spark, paths["player_activity"], f"{tmp_path}/cleaned")
    scored_df = training.evaluate_classifier(
        spark, f"{tmp_path}/cleaned", f"{tmp_path}/holdout", SMALL_MODEL_PARAMS
    )
    assert (scored_df.count(), scored_df.filter("is_test").count()) == (40, 8)
    assert "ReadSchema: struct<quick_churn:int>" in get_executed_plan(
        holdout_spy.call_args.args[0].select("quick_churn")
    )


def test_daily_rerun_leaves_score_and_archive_files_unchanged(spark, paths, tmp_path):
    def run_and_list_files(run_date):
        scoring.run_daily_cycle(
            spark, paths["predictions"], str(tmp_path), run_date, months=1
        )
        return {
            file
            for store in ("scores", "archive")
            for file in (tmp_path / store).rglob("*.parquet")
        }

    first_date = dt.date(2024, 3, 2)
    second_date = dt.date(2024, 4, 16)
    run_and_list_files(first_date)
    assert run_and_list_files(second_date) == run_and_list_files(first_date)
    archived_rows = collect_sorted_rows(
        scoring.read_tiered_scores(spark, str(tmp_path)).filter("tier = 'archive'"),
        "account_id",
        "archived_on",
    )
    assert archived_rows == [(0, second_date), (1, second_date)]
    assert collect_sorted_rows(
        spark.read.csv(f"{tmp_path}/riskiest/2024-04-15", header=True), "account_id"
    ) == [("3",)]


def test_rewrites_only_partitions_with_changed_files_or_new_labels(
    spark, paths, tmp_path
):
    def ingest_and_count(name, rows):
        parquet(
            tmp_path / "in coming" / f"{name}.parquet", rows, schemas.PREDICTIONS_SCHEMA
        )
        return maintenance.add_predictions(
            spark, f"{tmp_path}/in coming", f"{tmp_path}/store"
        ).count()

    def list_first_partition_files():
        return sorted(tmp_path.glob("store/score_date=2024-01-01/*.parquet"))

    assert ingest_and_count("first", [make_prediction(99, "2024-01-01", 0.5)] * 2) == 2
    original_files = list_first_partition_files()
    assert (
        ingest_and_count(
            "second",
            [
                make_prediction(1, "2024-01-02", 0.5),
                make_prediction(1, "2024-01-03", 0.5),
            ],
        )
        == 4
    )
    assert ingest_and_count("second", [make_prediction(1, "2024-01-02", 0.5)] * 5) == 7
    stored_df = maintenance.backfill_labels(
        spark, paths["player_activity"], f"{tmp_path}/store", str(tmp_path)
    )
    assert (
        stored_df.filter("backfilled").count() == 5
        and original_files == list_first_partition_files() != []
    )


def test_baseline_curve_is_written_as_single_sorted_csv(spark, paths, tmp_path):
    preparation.clean_table(spark, paths["player_activity"], f"{tmp_path}/cleaned")
    training.fit_survival_baseline(spark, f"{tmp_path}/cleaned", f"{tmp_path}/curve")
    (csv_file,) = tmp_path.glob("curve/*.csv")
    assert csv_file.read_text().splitlines() == [
        "month,survival_prob",
        *(f"{m},0.5" for m in range(61)),
    ]


def test_incremental_lifetime_refresh_matches_full_rebuild(spark, tmp_path):
    def write_feed(name, day, rows):
        records = [
            dict(row, record_id=100 * day + i, sent_at=dt.datetime(2024, 7, day))
            for i, row in enumerate(rows)
        ]
        return parquet(
            tmp_path / f"{name}.parquet", records * 2, schemas.ACTIVITY_FEED_SCHEMA
        )

    initial_rows = [
        activity(1, month(1)),
        activity(2, month(4)),
        activity(3, month(6)),
        activity(6, month(6)),
    ]
    initial_rows += [
        activity(4, month(1)),
        activity(4, month(1), brand_id="B"),
        activity(None, month(1)),
    ]
    inactive_row = activity(3, month(6), total_deposit=0.0, total_handle=None)
    feed_path = write_feed(
        "feed",
        9,
        [activity(1, month(7)), inactive_row, activity(4, month(1)), activity(5, None)],
    )
    export_path = parquet(
        tmp_path / "export.parquet", initial_rows, schemas.ACTIVITY_SCHEMA
    )
    store_path, lifetimes_path, quarantine_path = (
        f"{tmp_path}/{name}" for name in ("activity", "lifetimes", "quarantine")
    )
    maintenance.import_activity(spark, export_path, store_path)
    maintenance.import_lifetimes(spark, export_path, lifetimes_path)

    merged_df = maintenance.merge_feed(spark, feed_path, store_path, quarantine_path)
    assert collect_sorted_rows(spark.read.parquet(quarantine_path), "account_id") == [
        (5,),
        (5,),
    ]
    transitions_df = maintenance.refresh_lifetimes(
        spark, feed_path, store_path, lifetimes_path
    ).select("account_id", "transition")
    assert dict(transitions_df.collect()) == {
        1: "returned",
        2: "churned",
        3: "removed",
        4: "added",
        6: "same",
    }

    stale_feed_path = write_feed("stale", 2, [activity(3, month(6))])
    assert collect_sorted_rows(
        maintenance.merge_feed(spark, stale_feed_path, store_path, quarantine_path)
    ) == collect_sorted_rows(merged_df)
    assert (
        maintenance.refresh_lifetimes(spark, feed_path, store_path, lifetimes_path)
        .filter("changed")
        .isEmpty()
    )
    rebuilt_df = preparation.read_lifetimes(spark, store_path)
    assert collect_sorted_rows(
        maintenance.open_lifetime_store(spark, lifetimes_path).read()
    ) == collect_sorted_rows(rebuilt_df)


def test_scoring_validation_assigns_first_matching_status(spark):
    rows = [
        make_player(1, total_ngr=NAN),
        make_player(1),
        make_player(1, BATCH_DATES[1]),
        make_player(None),
        make_player(4, total_handle=-1),
    ]
    rows += [make_player(2, total_deposit=-1), make_player(2, partner_id="")]
    assert collect_sorted_rows(
        validate_scoring_rows(make_df(spark, rows, schemas.NEW_PLAYERS_SCHEMA)),
        "account_id",
        "status",
        "copies",
    ) == [
        (1, "ok", 1),
        (1, "ok", 2),
        (2, "conflict", 1),
        (2, "missing_key", 1),
        (4, "bad_amount", 1),
        (None, "missing_key", 1),
    ]


def test_config_coverage_assigns_first_matching_status(spark, paths):
    rows = [("P", "S", "q", "quick_churn", "b")] * 2 + [
        ("P", "s", "q", "Quick_Churn", "b")
    ]
    rows += [("P", "U", "q", "quick_churn", "b"), ("P", "U", "  ", "quick_churn", "b")]
    coverage_df = compute_config_coverage(
        make_df(spark, rows, schemas.SEGMENT_CONFIG_SCHEMA),
        spark.read.parquet(paths["player_activity"]),
    )
    assert collect_sorted_rows(coverage_df, "state", "status", "activity_rows") == [
        ("S", "ok", 30),
        ("T", "unconfigured", 30),
        ("U", "conflict", 0),
        ("U", "missing_field", 0),
        ("s", "unknown_target", 0),
    ]


@pytest.mark.parametrize(
    "command", [[], *([job.__name__.replace("_", "-")] for job in JOBS)], ids=" ".join
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([*command, "--help"])
    assert capsys.readouterr().out.startswith("usage: lapsewise")
