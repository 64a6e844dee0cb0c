"""Tests that the alternative models recover known effects from simulated accounts with some null features."""

import numpy as np
import pytest

from lapsewise.models import survival_boosting
from lapsewise.operators.survival import fit_weibull
from tests.support import make_df

MONTHLY_CHURN = np.array([0.5, 0.1])


def test_weibull_fit_matches_grid_search_and_requires_two_distinct_event_times(spark):
    lifetimes = [(0, 1), (0, 1), (2, 1), (7, 1), (7, 0), (1500, 0)]
    rows = [("fit", *row) for row in lifetimes] + [
        ("tied", 3, 1),
        ("tied", 3, 1),
        ("none", 9, 0),
        (None, 1, 1),
    ]
    fits = {
        row.g: row
        for row in fit_weibull(
            make_df(spark, rows, "g string, duration int, event int"), ["g"]
        ).collect()
    }
    assert set(fits) == {"fit", "tied", "none"} and fits["tied"][3:] == fits["none"][
        3:
    ] == (None, None, None)
    shape, scale = np.meshgrid(np.geomspace(0.05, 3, 800), np.geomspace(1, 5000, 800))
    log_likelihoods = sum(
        event * (np.log(shape / scale) + (shape - 1) * np.log((months + 1) / scale))
        - ((months + 1) / scale) ** shape
        for months, event in lifetimes
    )
    assert (
        log_likelihoods.max()
        <= fits["fit"].log_likelihood
        < log_likelihoods.max() + 1e-3
    )
    assert fits["fit"][3:5] == pytest.approx(
        (shape.flat[log_likelihoods.argmax()], scale.flat[log_likelihoods.argmax()]),
        rel=0.02,
    )
