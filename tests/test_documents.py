"""Test strict JSON parsing. The malformed documents here are synthetic."""

import datetime as dt
import json

from lapsewise.operators.model_cards import build_model_cards
from lapsewise.operators.versions import (
    get_current_versions,
    parse_runs,
    get_unusable_runs,
)
from lapsewise.schemas import (
    MODEL_RUNS_SCHEMA,
    PREDICTIONS_SCHEMA,
    SEGMENT_CONFIG_SCHEMA,
)
from tests.support import make_df, make_prediction, collect_sorted_rows


def run(run_id, metrics_json, meta_json=None, day=1, **segment):
    trained_at = dt.datetime(2024, 1, day)
    return dict(
        run_id=run_id,
        trained_at=trained_at,
        metrics_json=metrics_json,
        meta_json=meta_json,
        **segment
    )


def test_run_requires_well_formed_json_object_with_valid_auc(spark):
    invalid_metrics = [
        None,
        '{"auc_roc": 0.7, "brier":',
        '{"auc_roc": 0.7} trailing',
        '{"auc_roc": 0.7}]',
        '{"auc_roc": 0.7}, {}',
        '[{"auc_roc": 0.7}]',
        '{"auc_roc": "0.7"}',
        '{"auc_roc": true}',
        '{"auc_roc": 1.01}',
        '{"auc_roc": 0.7, "brier": NaN}',
    ]
    rows = [
        run(i, metrics_json, day=9) for i, metrics_json in enumerate(invalid_metrics)
    ]
    rows += [
        run(20, '{"auc_roc": 1}', day=2),
        run(21, '{"auc_roc": 6e-1}', day=2),
        run(22, '{"auc_roc": 0.9}'),
    ]
    runs_df = make_df(
        spark, [*rows, run(23, '{"auc_roc": 0}', partner_id="P")], MODEL_RUNS_SCHEMA
    )
    assert collect_sorted_rows(
        get_current_versions(runs_df), "run_id", "versions", "auc_roc"
    ) == [(21, 3, 0.6), (23, 1, 0.0)]
    assert collect_sorted_rows(get_unusable_runs(runs_df), "run_id") == [
        (i,) for i in range(10)
    ]


def test_duplicate_key_in_nested_object_uses_last_value(spark):
    metrics_json = (
        '{"auc_roc": 0.7, "folds": [{"auc": 0.6, "auc": 0.8}], "AUC_ROC": 0.1}'
    )
    meta_json = '{"xgb_params": {"max_depth": 3, "n_estimators": 9, "max_depth": 5}}'
    runs_df = make_df(
        spark,
        [
            run(1, metrics_json, meta_json),
            run(2, metrics_json, '{"xgb_params": 4}'),
            run(3, "null"),
        ],
        MODEL_RUNS_SCHEMA,
    )
    parsed = collect_sorted_rows(
        parse_runs(runs_df).filter("run_id < 3"),
        "run_id",
        "auc_roc",
        "max_depth",
        "n_estimators",
    )
    assert parsed == [(1, 0.7, 5, 9), (2, 0.7, None, None)]
    assert collect_sorted_rows(get_unusable_runs(runs_df), "run_id") == [(3,)]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    metrics_json = '{"auc_roc": 0.7, "auc_pr": "high", "brier": 0.2, "n_train": 2.5}'
    meta_json = '{"numeric_cols": ["a", 1], "categorical_cols": [], "xgb_params": {"max_depth": "4", "n_estimators": 9}}'
    parsed = parse_runs(
        make_df(spark, [run(1, metrics_json, meta_json)], MODEL_RUNS_SCHEMA)
    ).first()
    assert (parsed.auc_roc, parsed.auc_pr, parsed.brier, parsed.n_train) == (
        0.7,
        None,
        0.2,
        None,
    )
    assert (
        parsed.numeric_cols,
        parsed.categorical_cols,
        parsed.max_depth,
        parsed.n_estimators,
    ) == (None, [], None, 9)


def test_model_card_uses_only_predictions_from_serving_run(spark):
    runs = [
        run(1, '{"auc_roc": 0.9, "n_train": 500}', "{", partner_id="P", state="S"),
        run(2, '{"auc_roc": 0.7}'),
    ]
    configs = [
        ("P", "S", "100% of rows", "quick_churn", "bucket"),
        ("P", "T", None, "quick_churn", "bucket"),
    ]
    predictions = [
        make_prediction(i, "2024-02-01", 0.5, label=i % 2, run_id=1 if i < 40 else 2)
        for i in range(50)
    ]
    cards_df = build_model_cards(
        make_df(spark, runs, MODEL_RUNS_SCHEMA),
        make_df(spark, configs, SEGMENT_CONFIG_SCHEMA),
        make_df(spark, predictions, PREDICTIONS_SCHEMA),
    )
    segment_row, fallback_row = cards_df.orderBy("state").collect()
    assert (
        segment_row.model_scope,
        segment_row.served_records,
        len(segment_row.concerns),
    ) == ("segment", 40, 2)
    assert all(
        text in segment_row.card
        for text in (
            "| AUC-ROC | 0.900 | 0.500 |",
            "100% of rows",
            "consider retraining",
        )
    )
    assert (
        fallback_row.model_scope,
        fallback_row.run_id,
        fallback_row.config_status,
    ) == ("global", 2, "missing_field")
    assert "Training rows: unknown" in fallback_row.card
