"""Test cleaning rules, labels and profiling against hand-computed results."""

import datetime as dt
import math

import pytest

from lapsewise.operators import audits, profiling
from lapsewise.operators.lifetimes import build_account_lifetimes, preview_labels
from lapsewise.schemas import ACTIVITY_SCHEMA
from tests.support import INF, NAN, activity, make_df, month, collect_sorted_rows

FEBRUARY = dt.date(2024, 2, 20)
MARCH = dt.date(2024, 3, 2)

ROWS = [
    activity(1, month(2), ftd_date=FEBRUARY, qp_date=FEBRUARY, total_ngr=None),
    activity(1, month(2), ftd_date=FEBRUARY, qp_date=FEBRUARY, total_ngr=NAN),
    activity(
        1,
        month(5),
        ftd_date=FEBRUARY,
        qp_date=FEBRUARY,
        total_deposit=0.0,
        partner_id="Q",
    ),
    activity(2, month(1)),
    activity(2, month(1), brand_id="a", total_deposit=0.0, total_handle=0.0),
    activity(2, month(3)),
    activity(3, month(2), total_deposit=None, total_handle=0.0),
    activity(
        4,
        month(6),
        reg_date=dt.date(2024, 6, 28),
        ftd_date=None,
        qp_date=None,
        total_deposit=NAN,
    ),
    activity(5, month(1), reg_date=month(2)),
    activity(6, month(2), ftd_date=MARCH, qp_date=MARCH),
    activity(6, month(8), ftd_date=MARCH, qp_date=MARCH, total_handle=-3.0),
    activity(7, month(5), total_deposit=INF),
    activity(7, None),
    activity(None, month(5)),
]


@pytest.fixture(scope="module")
def raw(spark):
    return make_df(spark, ROWS, ACTIVITY_SCHEMA)


def test_cleaning_funnel_counts_rows_removed_by_each_rule(raw):
    assert collect_sorted_rows(audits.cleaning_funnel(raw)) == [
        (0, "raw", 14, 7, 0),
        (1, "keyed", 12, 7, 2),
        (2, "distinct", 11, 7, 1),
        (3, "unconflicted", 8, 6, 3),
        (4, "active", 7, 5, 1),
        (5, "registered", 6, 4, 1),
        (6, "cleaned", 5, 4, 1),
    ]


def test_correlation_uses_pairwise_complete_rows(spark):
    df = make_df(
        spark,
        [(1, 2, 0.1), (2, 4, 0.1), (3, NAN, 0.1), (4, 8, 0.1)],
        "a double, b double, c double",
    )
    correlations = {
        (a, b): stats
        for a, b, *stats in profiling.compute_correlations(
            df, ["a", "b", "c"]
        ).collect()
    }
    assert correlations["a", "b"] == correlations["b", "a"] == [3, pytest.approx(1)]
    assert (correlations["a", "a"], correlations["a", "c"], correlations["c", "c"]) == (
        [4, 1.0],
        [4, None],
        [4, None],
    )


def test_histograms_include_max_in_last_bin_and_pad_range_of_constant_column(spark):
    rows = [("a", 0), ("a", 3), ("a", None), ("b", 2), ("c", None)]
    histograms_df = profiling.compute_histograms(
        make_df(spark, rows, "column_name string, value double"),
        {"a": 3, "b": 2, "c": 2},
    )
    assert collect_sorted_rows(histograms_df) == [
        ("a", 1, 0, 1, 1),
        ("a", 2, 1, 2, 0),
        ("a", 3, 2, 3, 1),
        ("b", 1, 1.5, 2, 0),
        ("b", 2, 2, 2.5, 1),
    ]
