"""Tests for survival curves and concordance, using small examples and a brute-force pairwise reference."""

import numpy as np
import pytest

from lapsewise.operators import survival
from lapsewise.operators.concordance import concordance
from tests.support import NAN, make_df, collect_sorted_rows

LIFETIMES_SCHEMA = "duration int, event int"


def test_curve_includes_month_zero_and_forward_fills(spark):
    lifetimes_df = make_df(
        spark, [(0, 1), (1, 1), (1, 0), (2, 1), (3, 0)], LIFETIMES_SCHEMA
    )
    curve = survival.fit_survival_curve(lifetimes_df)
    assert curve[:61] == pytest.approx([0.8, 0.6] + [0.3] * 59)
    assert survival.compute_horizon_brier(
        lifetimes_df, curve, horizons=[1]
    ).first().brier == pytest.approx(0.24)
    assert (
        survival.with_median_lifetime(survival.compute_kaplan_meier(lifetimes_df))
        .first()
        .median_lifetime
        == 2
    )


def test_curve_can_reach_zero_and_keeps_long_lifetimes_at_risk(spark):
    lifetimes_df = make_df(
        spark,
        [("gone", 1, 1), ("long", 90, 1), (None, 0, 1)],
        f"g string, {LIFETIMES_SCHEMA}",
    )
    last_month_df = survival.compute_kaplan_meier(lifetimes_df, ["g"]).filter(
        "month >= 60"
    )
    assert collect_sorted_rows(last_month_df) == [
        ("gone", 60, 0, 0, 0, 0.0),
        ("long", 60, 1, 0, 0, 1.0),
    ]


def test_survival_lookup_is_a_step_function(spark):
    months_df = make_df(spark, [(-1,), (0,), (1.9,), (50,), (None,)], "t double")
    result_df = months_df.selectExpr(
        "t", survival.survival_at_expr([0.8, 0.6, 0.3], "t")
    )
    assert dict(result_df.collect()) == {-1: 1.0, 0: 0.8, 1.9: 0.6, 50: 0.3, None: None}


def test_concordance_matches_brute_force_pair_count(spark, any_partitioning):
    rng = np.random.default_rng(2)
    duration = np.r_[np.zeros(100, int), rng.integers(0, 70, 199), 1500]
    churned = rng.random(300) < 0.7
    value = rng.normal(size=300).round(1)
    rows = [
        *zip(duration.tolist(), churned.astype(int).tolist(), value.tolist()),
        (3, 1, None),
        (3, 1, NAN),
    ]
    comparable = churned[:, None] & (
        (duration[:, None] < duration) | ((duration[:, None] == duration) & ~churned)
    )
    n_concordant = (comparable & (value[:, None] < value)).sum()
    n_tied = (comparable & (value[:, None] == value)).sum()
    assert collect_sorted_rows(
        concordance(make_df(spark, rows, f"{LIFETIMES_SCHEMA}, value double"))
    ) == [
        (
            300,
            comparable.sum(),
            n_concordant,
            n_tied,
            pytest.approx((n_concordant + n_tied / 2) / comparable.sum()),
        )
    ]


def test_concordance_without_churn_is_null(spark):
    censored_df = make_df(
        spark, [(1, 0, 1), (2, 0, 2)], f"{LIFETIMES_SCHEMA}, value double"
    )
    assert collect_sorted_rows(concordance(censored_df)) == [(2, 0, 0, 0, None)]
