"""Tests comparing the executor-local tree learner with a brute-force search. No Spark session is required."""

from unittest.mock import Mock

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from lapsewise.models import trees
from lapsewise.models.trees import (
    MISSING_SENTINEL,
    Booster,
    BoostingParams,
    fit_boosters_by_group,
)
from tests.support import auc


def make_synthetic_data(rng, n_rows):
    """Generate two numeric features and one categorical feature, with labels and their true log-odds.

    The label depends on the first feature, whether the second is missing, and whether the category is 3.
    """
    x = np.column_stack(
        [
            rng.normal(size=n_rows).round(1),
            rng.normal(size=n_rows).round(1),
            rng.integers(0, 6, n_rows),
        ]
    )
    x[rng.random(n_rows) < 0.2, 1] = MISSING_SENTINEL
    log_odds = 1.5 * x[:, 0] + 2 * (x[:, 1] == MISSING_SENTINEL) - 3 * (x[:, 2] == 3)
    return x, (rng.logistic(size=n_rows) < log_odds) * 1.0, log_odds


def fit_single_group(x, label, weight=None, **params):
    weight = np.ones(len(x)) if weight is None else weight
    return fit_boosters_by_group(
        np.zeros(len(x), int), x, label, weight, 2, BoostingParams(**params)
    )[0]


def brute_force_tree(x, gradient, hessian, depth):
    """Return each row's Newton step from a greedy tree built by evaluating every split of every column."""

    def score_node(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    splits = [
        x[:, j] <= v if j < 2 else x[:, j] == v
        for j in range(3)
        for v in np.unique(x[:, j])
    ]
    splits = [
        left for left in splits if min(hessian[left].sum(), hessian[~left].sum()) >= 1
    ]
    best_split = max(
        splits, key=lambda left: score_node(left) + score_node(~left), default=None
    )
    steps = np.full(len(x), -gradient.sum() / (hessian.sum() + 1))
    if (
        depth
        and best_split is not None
        and score_node(best_split) + score_node(~best_split)
        > score_node(slice(None)) + 1e-6
    ):
        for mask in (best_split, ~best_split):
            steps[mask] = brute_force_tree(
                x[mask], gradient[mask], hessian[mask], depth - 1
            )
    return steps


def test_trees_match_brute_force_search():
    x, label, _ = make_synthetic_data(np.random.default_rng(6), 300)
    expected = np.full(300, np.log(label.mean() / (1 - label.mean())))
    for _ in range(8):
        p = 1 / (1 + np.exp(-expected))
        expected += 0.3 * brute_force_tree(x, p - label, p * (1 - p), 3)
    params = dict(
        n_estimators=8,
        max_depth=3,
        learning_rate=0.3,
        subsample=1,
        colsample_bytree=1,
        max_bin=1000,
    )
    assert_allclose(
        fit_single_group(x, label, **params).log_odds(x), expected, atol=1e-5
    )


def test_booster_learns_synthetic_signal_and_round_trips_through_bytes():
    x, label, true_log_odds = make_synthetic_data(np.random.default_rng(7), 4000)
    booster = fit_single_group(x[:3000], label[:3000])
    assert booster.nodes.shape == (400, 15)
    assert (
        auc(label[3000:], booster.log_odds(x[3000:]))
        > auc(label[3000:], true_log_odds[3000:]) - 0.02
    )
    assert_array_equal(
        Booster.from_bytes(booster.to_bytes()).log_odds(x[::-1]),
        booster.log_odds(x)[::-1],
    )


def test_model_is_independent_of_row_order_and_other_groups():
    rng = np.random.default_rng(8)
    x, label, _ = make_synthetic_data(rng, 600)
    group = rng.permutation(np.repeat([5, 9, 70, 71], [1, 7, 92, 500]))
    boosters_by_group = fit_boosters_by_group(
        group, x, label, np.ones(600), 2, BoostingParams(n_estimators=30)
    )
    for group_id, booster in boosters_by_group.items():
        group_indices = np.flatnonzero(group == group_id)[::-1]
        assert_array_equal(
            booster.log_odds(x),
            fit_single_group(
                x[group_indices], label[group_indices], n_estimators=30
            ).log_odds(x),
        )


def test_sample_weights_are_equivalent_to_repeated_rows():
    rng = np.random.default_rng(9)
    (x, label, _), repeats = make_synthetic_data(rng, 200), rng.integers(1, 4, 200)
    params = dict(n_estimators=5, subsample=1, colsample_bytree=1, max_bin=1000)
    unweighted_booster = fit_single_group(
        x.repeat(repeats, axis=0), label.repeat(repeats), **params
    )
    assert_allclose(
        fit_single_group(x, label, repeats * 1.0, **params).log_odds(x),
        unweighted_booster.log_odds(x),
        atol=1e-5,
    )


def test_tree_evaluates_splits_only_for_sampled_columns(monkeypatch):
    monkeypatch.setattr(trees, "_grow", grow_spy := Mock(wraps=trees._grow))
    x, label, _ = make_synthetic_data(np.random.default_rng(10), 300)
    fit_single_group(x, label, n_estimators=1, colsample_bytree=1)
    fit_single_group(x, label, n_estimators=60, colsample_bytree=0.5)
    full_split_count, *sampled_split_counts = (
        len(call.args[2].group) for call in grow_spy.call_args_list
    )
    assert np.mean(sampled_split_counts) == pytest.approx(
        full_split_count / 2, rel=0.25
    )


def test_rare_binary_value_gets_its_own_bin():
    x = np.ones((2000, 3))
    x[:10, 0] = 0
    label = np.r_[np.ones(10), np.arange(1990) % 2]
    rare_log_odds, common_log_odds = fit_single_group(
        x, label, n_estimators=20
    ).log_odds(x[9:11])
    assert rare_log_odds > common_log_odds + 0.5


def test_rejects_invalid_labels_and_params():
    with pytest.raises(ValueError, match="0 or 1"):
        fit_single_group(np.zeros((2, 3)), np.array([1, np.nan]))
    with pytest.raises(ValueError, match="out of range"):
        BoostingParams(subsample=0)
