"""Test that rank-based drift matches drift computed by pooling each segment with a full copy of its reference."""

import numpy as np
import pytest

from lapsewise.operators.drift import drift, shared_reference_drift
from tests.brute_force import compute_drift
from tests.comparison import assert_same_rows
from tests.support import INF, NAN, make_df, collect_sorted_rows

INVALID_VALUES = [NAN, INF, -INF, None]
VALUES_SCHEMA = "feature string, value double"


def sample(rng, size, shift=0.0, decimals=1):
    return np.maximum(rng.normal(shift, size=size), 0).round(decimals).tolist()


def test_drift_matches_known_values(spark, any_partitioning):
    current = {
        "apart": [3, 4, 5, 6],
        "same": [1, 2, 2],
        "unmatched": [1],
        "unusable": [],
    }
    reference = {"apart": [1, 2], "same": [1, 2, 2], "unusable": [1]}
    input_dfs = [
        make_df(
            spark,
            [
                (feature, value)
                for feature, values in dataset.items()
                for value in values + INVALID_VALUES
            ],
            VALUES_SCHEMA,
        )
        for dataset in (current, reference)
    ]
    assert collect_sorted_rows(drift(*input_dfs, bins=2)) == [
        (
            "apart",
            4,
            2,
            pytest.approx(0.362990, abs=1e-6),
            pytest.approx(0.746566, abs=1e-6),
        ),
        ("same", 3, 3, 0.0, 0.0),
        ("unmatched", 1, 0, None, None),
        ("unusable", 0, 1, None, None),
    ]


def test_shared_reference_drift_matches_brute_force(spark, any_partitioning):
    rng = np.random.default_rng(5)
    references = {
        "tied": sample(rng, 150),
        "distinct": rng.normal(size=40).tolist(),
        "constant": [0.5] * 30,
        "single": [1.0],
        "empty": [],
    }
    segments = {
        (feature, segment_id): sample(rng, size, shift, decimals)
        for feature in references
        for segment_id, (size, shift, decimals) in enumerate(
            [
                (0, 0, 1),
                (1, 0, 1),
                (2, 9, 1),
                (7, -9, 1),
                (11, 0, 0),
                (31, 0.5, 9),
                (60, 0, 1),
                (400, 1, 1),
            ]
        )
    }
    current_rows = [
        (*key, value)
        for key, values in segments.items()
        for value in values + INVALID_VALUES
    ]
    reference_rows = [
        (feature, value)
        for feature, values in references.items()
        for value in values + INVALID_VALUES
    ]
    drift_df = shared_reference_drift(
        make_df(
            spark,
            [*current_rows, ("tied", None, 1.0)],
            "feature string, segment int, value double",
        ),
        make_df(spark, reference_rows, VALUES_SCHEMA),
        ["segment"],
    )
    expected = [
        (*key, *compute_drift(values, references[key[0]]))
        for key, values in segments.items()
    ]
    assert_same_rows(drift_df.collect(), expected)
