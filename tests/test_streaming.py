"""Tests that streaming queries handle out-of-order data and recover after a failure."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from lapsewise.schemas import (
    ACTIVITY_SCHEMA,
    ACTIVITY_FEED_SCHEMA,
    NEW_PLAYERS_SCHEMA,
    PREDICTIONS_SCHEMA,
)
from lapsewise.sources.keyed_table import KeyedTable
from lapsewise.streaming.activity import (
    compute_account_inactivity,
    compute_activity_spells,
    upsert_active_months,
    upsert_latest_records,
)
from lapsewise.streaming.runtime import read_file_stream, replay_as_stream
from lapsewise.streaming.scores import maintain_rolling_health, score_player_stream
from tests.support import (
    activity,
    month,
    parquet,
    make_prediction,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Yield a function that writes rows to a new file in the landing directory and returns a stream over that directory."""

    def write_and_read_stream(rows, schema):
        landing_dir = tmp_path / "landing"
        parquet(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet", rows, schema
        )
        return read_file_stream(spark, str(landing_dir), schema, files_per_batch=1)

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield write_and_read_stream


def test_late_arriving_month_merges_two_activity_spells(deliver, tmp_path):
    rows = [activity(1, month(1)), activity(1, month(5)), activity(2, month(4))]
    active_months_df = upsert_active_months(
        deliver(rows, ACTIVITY_SCHEMA), str(tmp_path)
    )
    assert collect_sorted_rows(
        compute_activity_spells(active_months_df).filter("account_id = 1")
    ) == [
        (1, month(1), month(1), 1, False, True),
        (1, month(5), month(5), 1, True, False),
    ]
    late_rows = [
        activity(1, month(4)),
        activity(1, month(1), brand_id="B"),
        activity(3, month(7)),
    ]
    active_months_df = upsert_active_months(
        deliver(late_rows, ACTIVITY_SCHEMA), str(tmp_path)
    )
    assert collect_sorted_rows(
        compute_activity_spells(active_months_df).filter("account_id = 1")
    ) == [(1, month(1), month(5), 3, False, False)]
    assert collect_sorted_rows(
        compute_account_inactivity(active_months_df), "account_id", "churned"
    ) == [(1, 0), (2, 1), (3, 0)]


def test_stale_or_redelivered_record_does_not_overwrite_latest(deliver, tmp_path):
    def make_record(record_id, day, account_id=1):
        return activity(
            account_id, month(1), record_id=record_id, sent_at=dt.datetime(2024, 7, day)
        )

    deliver(
        [make_record(1, 9), make_record(2, 9), make_record(3, 9, account_id=None)],
        ACTIVITY_FEED_SCHEMA,
    )
    latest_df = upsert_latest_records(
        deliver([make_record(1, 9), make_record(4, 2)], ACTIVITY_FEED_SCHEMA),
        str(tmp_path),
    )
    assert collect_sorted_rows(latest_df, "record_id", "versions") == [(2, 3)]
    assert collect_sorted_rows(
        latest_df.sparkSession.read.parquet(f"{tmp_path}/quarantine"), "record_id"
    ) == [(3,)]


def test_batch_retried_after_failure_is_not_double_counted(
    deliver, tmp_path, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(self, df):
        original_upsert(self, df)
        raise RuntimeError("stopped")

    midnight_row = make_prediction(1, "2024-01-01 00:00", 0.75, label=1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        maintain_rolling_health(
            deliver([midnight_row, midnight_row], PREDICTIONS_SCHEMA), str(tmp_path)
        )
    after_midnight_row = make_prediction(1, "2024-01-01 00:00:00.000001", 0.75, label=0)
    health_df = maintain_rolling_health(
        deliver([after_midnight_row], PREDICTIONS_SCHEMA), str(tmp_path)
    )
    assert [row.n_records for row in health_df.orderBy("snapshot").collect()] == [2] + [
        3
    ] * 8


@pytest.mark.parametrize("files", [1, 3])
def test_replay_uses_multiple_batches_and_is_idempotent(
    spark, deliver, tmp_path, files
):
    for _ in range(files):
        deliver(
            [make_prediction(1, "2024-01-01 00:00", 0.5, label=1)] * (6 // files),
            PREDICTIONS_SCHEMA,
        )
    for _ in range(2):
        stream = replay_as_stream(
            spark, f"{tmp_path}/landing", PREDICTIONS_SCHEMA, str(tmp_path)
        )
        assert {
            row.n_records
            for row in maintain_rolling_health(stream, str(tmp_path)).collect()
        } == {6}
    assert len(list(tmp_path.glob("table/*/_FINISHED"))) == 3 and (
        tmp_path / "replayed"
    ).exists() == (files == 1)
