"""Test ranking, calibration and decision metrics against exact-fraction and all-pairs reference implementations."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from lapsewise.operators import decisions, sketches
from lapsewise.operators.accuracy import (
    accuracy,
    curve_area,
    reliability_curve,
    roc_curve,
)
from tests.brute_force import compute_decile_edges
from tests.comparison import assert_same_rows
from tests.support import NAN, auc, make_df, collect_sorted_rows

SCORES_SCHEMA = "g int, score double, label int"
INVALID_ROWS = [
    (0, NAN, 1),
    (0, None, 1),
    (0, 1.5, 0),
    (0, -0.1, 0),
    (0, 0.5, None),
    (0, 0.5, 2),
    (None, 0.5, 1),
]


@pytest.fixture(scope="module")
def groups():
    """Generate groups of 1 to 60 rows, from heavily tied to all-distinct scores, some with a single class or score."""
    rng = np.random.default_rng(3)
    score_levels = (1, 2, 4, 20, 10**6)
    return {
        size: (
            rng.integers(0, score_levels[size % 5], size) / score_levels[size % 5],
            (rng.random(size) < size % 7 / 6) * 1,
        )
        for size in range(1, 61)
    }


@pytest.fixture(scope="module")
def scored(spark, groups):
    rows = [
        (g, *row)
        for g, (scores, labels) in groups.items()
        for row in zip(scores.tolist(), labels.tolist())
    ]
    return make_df(spark, rows + INVALID_ROWS, SCORES_SCHEMA)


def compute_expected_bins(scores, labels):
    for bin_number, (low, high) in enumerate(
        pairwise(sorted(set(compute_decile_edges(scores)))), start=1
    ):
        in_bin = np.array(
            [
                (low < Fraction(s) or bin_number == 1) and Fraction(s) <= high
                for s in scores
            ]
        )
        if in_bin.any():
            yield bin_number, float(low), float(high), int(in_bin.sum()), scores[
                in_bin
            ].mean(), labels[in_bin].mean()


def compute_expected_metrics(scores, labels):
    pos_scores = scores[labels == 1]
    neg_scores = scores[labels == 0]
    bins = list(compute_expected_bins(scores, labels))
    return (
        len(scores),
        len(pos_scores),
        (
            (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
            if len(pos_scores) and len(neg_scores)
            else None
        ),
        (
            np.mean([labels[scores >= score].mean() for score in pos_scores])
            if len(pos_scores)
            else None
        ),
        np.mean((scores - labels) ** 2),
        (
            sum(n * abs(score - label) for *_, n, score, label in bins) / len(scores)
            if bins
            else None
        ),
    )


def test_metrics_match_reference_per_group(scored, groups, any_partitioning):
    assert_same_rows(
        accuracy(scored, ["g"]).collect(),
        [(g, *compute_expected_metrics(*rows)) for g, rows in groups.items()],
    )


def test_reliability_bins_match_reference_per_group(scored, groups, any_partitioning):
    expected = [
        (g, *bin_row)
        for g, rows in groups.items()
        for bin_row in compute_expected_bins(*rows)
    ]
    assert_same_rows(reliability_curve(scored, ["g"]).collect(), expected)


def test_roc_curve_drops_collinear_points_but_keeps_endpoints(spark, any_partitioning):
    scores = [0.9, 0.8, 0.7, 0.5, 0.5, 0.3, 0.2, 0.1]
    labels = [1, 1, 1, 1, 0, 0, 0, 0]
    curve_df = roc_curve(make_df(spark, zip([0] * 8, scores, labels), SCORES_SCHEMA))
    points = [(None, 0, 0), (0.9, 0, 1), (0.7, 0, 3), (0.5, 1, 4), (0.1, 4, 4)]
    assert_same_rows(
        curve_df.collect(),
        [(t, fp, tp, fp / 4, tp / 4, auc(labels, scores)) for t, fp, tp in points],
    )
    assert curve_area(curve_df, "fpr", "tpr").first().area == pytest.approx(
        auc(labels, scores)
    )


def test_roc_curve_has_null_auc_for_single_class(spark):
    assert collect_sorted_rows(
        roc_curve(make_df(spark, [(0, 0.4, 1)], SCORES_SCHEMA))
    ) == [
        (0.4, 0, 1, None, 1.0, None),
        (None, 0, 0, None, 0.0, None),
    ]


def test_score_equal_to_threshold_predicts_churn(spark):
    scored_df = make_df(spark, [(0, 0.9, 1), (0, 0.5, 1), (0, 0.5, 0)], SCORES_SCHEMA)
    assert collect_sorted_rows(decisions.confusion_matrix(scored_df)) == [
        (0, 0, 0),
        (0, 1, 1),
        (1, 0, 0),
        (1, 1, 2),
    ]
    report = {
        entry: metrics
        for entry, *metrics in decisions.classification_report(scored_df).collect()
    }
    assert report["0"] == [0, 0, 0, 1] and report["1"] == pytest.approx(
        [2 / 3, 1, 0.8, 2]
    )


def test_threshold_tradeoff_is_exact_at_percent_boundaries(spark):
    scores = [
        float(boundary_score)
        for pct in range(101)
        for boundary_score in (pct / 100, np.nextafter(pct / 100, 0))
    ]
    tradeoff_df = decisions.threshold_tradeoff(
        make_df(spark, [(0, score, 1) for score in scores], SCORES_SCHEMA), ["g"]
    )
    expected = {pct: sum(score >= pct / 100 for score in scores) for pct in range(101)}
    assert dict(tradeoff_df.select("threshold_pct", "tp").collect()) == expected


def test_estimated_auc_is_accurate_for_narrow_score_range(spark):
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 20_000)
    scores = 0.5 + 1e-9 * np.maximum(rng.normal(labels), 0)
    estimate = sketches.estimate_auc(
        make_df(spark, zip(0 * labels, scores, labels), SCORES_SCHEMA), ["g"]
    ).first()
    assert estimate.auc_estimate == pytest.approx(auc(labels, scores), abs=0.003)
