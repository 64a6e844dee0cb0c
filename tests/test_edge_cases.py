"""Edge cases that a naive implementation would handle incorrectly."""

import datetime as dt

from lapsewise.operators.health import compute_partner_drift
from lapsewise.operators.profiling import compute_correlations
from lapsewise.operators.versions import get_usable_runs
from lapsewise.schemas import MODEL_RUNS_SCHEMA, PREDICTIONS_SCHEMA
from tests.support import make_df, make_prediction, collect_sorted_rows


def test_constant_column_has_null_correlation_across_partitions(spark):
    df = spark.range(0, 44, numPartitions=2).selectExpr(
        "25D + id * 0 AS flat", "sqrt(id) AS rising"
    )
    non_null_df = compute_correlations(df, ["flat", "rising"]).filter(
        "correlation IS NOT NULL"
    )
    assert collect_sorted_rows(non_null_df, "column_a", "column_b") == [
        ("rising", "rising")
    ]


def test_metrics_json_allows_duplicate_keys_and_rejects_trailing_values(spark):
    documents = [
        '{"auc_roc": 0.7, "note": 1, "note": 2}',
        '{"auc_roc": 0.1, "auc_roc": 0.8}',
        '{"auc_roc": 0.7}, "end of document"',
        '{"auc_roc": 0.7}, {}',
        '{"auc_roc": 0.7}, {"a": 0}]',
    ]
    runs = [
        dict(run_id=i, trained_at=dt.datetime(2024, 1, 1), metrics_json=text)
        for i, text in enumerate(documents)
    ]
    assert collect_sorted_rows(
        get_usable_runs(make_df(spark, runs, MODEL_RUNS_SCHEMA)), "run_id", "auc_roc"
    ) == [(0, 0.7), (1, 0.8)]


def test_feature_without_current_values_has_null_drift(spark):
    window_df = make_df(
        spark, [make_prediction(1, "2024-04-01", 0.5, 1)], PREDICTIONS_SCHEMA
    )
    reference_df = make_df(
        spark,
        [
            ("P", "total_deposit_log", 1.0),
            ("P", "total_handle_log", 1.0),
            ("absent", "abs_ngr_log", 1.0),
        ],
        "partner_id string, feature string, value double",
    )
    assert collect_sorted_rows(
        compute_partner_drift(window_df, reference_df),
        "feature",
        "n_current",
        "n_reference",
        "kl",
    ) == [
        ("abs_ngr_log", 0, 0, None),
        ("total_deposit_log", 1, 1, 0.0),
        ("total_handle_log", 0, 1, None),
    ]
