"""Tests for the physical plan optimizations that the jobs rely on to scale."""

import datetime as dt
import re
from lapsewise.operators import decisions, health
from lapsewise.schemas import ACTIVITY_SCHEMA, PREDICTIONS_SCHEMA
from lapsewise.sources.score_store import write_partitioned_by_date
from lapsewise.sources.tables import read_table
from tests.support import make_df, month, make_prediction, collect_sorted_rows, settings


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            decisions.confusion_matrix(read_table(spark, data_dir, "predictions"))
        )
    assert (
        "ReadSchema: struct<score:double,label:int>" in plan
        and "In(label, [0,1])" in plan
    )


def test_labelled_window_prunes_date_partitions(spark, tmp_path):
    rows = [
        make_prediction(1, "2024-04-01 08:00", 0.5, 1),
        make_prediction(2, "2023-04-01 08:00", 0.5, 1),
    ]
    stored_df = write_partitioned_by_date(
        make_df(spark, rows, PREDICTIONS_SCHEMA), f"{tmp_path}/live"
    )
    # Corrupt the out-of-window partition so that the query fails unless it is pruned.
    next(tmp_path.glob("live/score_date=2023-04-01/*.parquet")).write_bytes(
        b"corrupted"
    )
    assert collect_sorted_rows(
        health.get_labelled_window(stored_df, dt.date(2024, 4, 15)), "account_id"
    ) == [(1,)]
