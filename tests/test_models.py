"""Tests for fitting, saving and applying the classifier and the segment models."""

import json

import numpy as np
import pytest
from numpy.testing import assert_allclose
from lapsewise.models.clustering import cluster_profiles
from lapsewise.models.logistic import coefficient_table, fit_logistic
from lapsewise.models.recalibration import IsotonicCalibrator
from lapsewise.models.trajectory import build_timeline_examples, trajectory_scores
from lapsewise.models.trees import BoostingParams
from lapsewise.operators.encoding import encode, feature_list, feature_names
from tests.support import to_pandas, auc, make_df, month, collect_sorted_rows

SMALL_MODEL_PARAMS = {"n_estimators": 4, "learning_rate": 0.3}
CAPS = {"total_deposit": 50.0, "total_handle": 90.0}


@pytest.fixture(scope="module")
def configured(spark):
    states = ("large", "small", "tiny", "lost", "empty")
    return make_df(
        spark, [("P", state) for state in states], "partner_id string, state string"
    )


def test_encoding_orders_categories_by_code_point_with_null_last(spark):
    categories = ["", "B", "a", "line\nbreak", "null", "Ａ", "\U0001f600", None]
    df = make_df(
        spark, enumerate([*categories, "unseen"]), "id int, c string"
    ).selectExpr("*", "double(NULL) AS x")
    features = feature_list(df.where("id < 8"), ["x"], ["c"])
    names = [row.name for row in feature_names(features).collect()]
    assert [
        json.loads(name.removeprefix("c=")) for name in names[:-1]
    ] == categories and names[-1] == "x"
    expected = [(i, i, 1.0) for i in range(8)] + [(i, 8, None) for i in range(9)]
    assert collect_sorted_rows(encode(df, features, ["id"], ["x"], ["c"])) == sorted(
        expected, key=repr
    )


def test_logistic_fit_handles_separable_data_and_requires_both_classes(spark):
    df = spark.range(200).selectExpr("id - 100 AS x", "int(id >= 100) AS y")
    intercept, weight = fit_logistic(df, "y", ["x"])[0]
    x = np.arange(200) - 100
    residual = 1 / (1 + np.exp(-intercept - weight * x)) - (x >= 0)
    assert_allclose([residual.sum(), residual @ x + weight], 0, atol=1e-8)
    assert collect_sorted_rows(
        coefficient_table(df.where("y = 1"), "y", {"x": "x"})
    ) == [("intercept", None), ("x", None)]


def test_small_input_gets_one_cluster_per_distinct_profile(spark):
    rows = [("P", "a", 0.1 + 0.2, 5), ("P", "b", 0.3, 5), ("P", "c", 0.9, 5)]
    profiles_df = make_df(
        spark, rows, "partner_id string, state string, m double, flat double"
    )
    clusters_df = cluster_profiles(profiles_df, ["m", "flat"])
    assert collect_sorted_rows(clusters_df, "state", "cluster_id", "distance") == [
        ("a", 0, 0),
        ("b", 0, 0),
        ("c", 1, 0),
    ]


def test_timeline_features_do_not_leak_data_after_cutoff(spark):
    schema = "account_id int, activity_month date, total_deposit_log double, total_handle_log double"
    rows = [(account_id, month(m), m, 2 * m) for account_id in (1, 2) for m in (2, 4)]
    rows += [
        (2, month(7), 9, 9),
        (2, month(9), 9, 9),
        (3, month(3), 1, 1),
        (4, month(8), 1, 1),
    ]
    examples_df = build_timeline_examples(
        make_df(spark, rows, schema).selectExpr(
            "*", "total_handle_log - 9 AS total_ngr_log"
        )
    )
    churned, retained = collect_sorted_rows(examples_df)
    assert (churned[:3], retained[:3]) == ((1, 1, 2), (2, 0, 2)) and churned[
        3:
    ] == retained[3:]


def test_timeline_model_outperforms_inactivity_baseline_on_holdout(spark):
    # Most accounts with a declining handle churn by June; only a few of the others do.
    declining_expr = "id % 2 = 0"
    churn_expr = "(id % 2 = 0) != (id % 7 = 0)"
    cleaned_df = (
        spark.range(5000)
        .selectExpr("id", "explode(sequence(1, 9)) AS m")
        .where(f"m <= 5 OR NOT ({churn_expr}) OR (m = 6 AND id % 3 > 0)")
        .selectExpr(
            "id AS account_id",
            "make_date(2024, m, 1) AS activity_month",
            "1D AS total_deposit_log",
            f"double(9 + id % 5 - IF({declining_expr}, m, 0)) AS total_handle_log",
            "0D AS total_ngr_log",
        )
    )
    test_pdf = to_pandas(
        trajectory_scores(cleaned_df, BoostingParams(**SMALL_MODEL_PARAMS)).where(
            "is_test"
        )
    )
    assert (
        len(test_pdf) == 1000
        and auc(test_pdf.churned, test_pdf.score)
        > auc(test_pdf.churned, test_pdf.months_silent) + 0.1
        > 0.7
    )


def test_calibrator_gives_same_scores_after_save_and_load(spark, tmp_path):
    df = spark.range(1000).selectExpr(
        "id / 999 AS score", "int(id * 7919 % 1000 < id / 2) AS label"
    )
    calibrator = IsotonicCalibrator.fit(df)
    calibrator.save(spark, str(tmp_path / "correction"))
    calibrated_rows = collect_sorted_rows(
        IsotonicCalibrator.load(spark, str(tmp_path / "correction")).apply(df)
    )
    assert calibrated_rows == collect_sorted_rows(calibrator.apply(df))
    assert sum(
        calibrated - label for _, label, calibrated in calibrated_rows
    ) == pytest.approx(0, abs=1e-9)
