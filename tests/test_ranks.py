"""Tests comparing exact ranks, quantiles, caps and splits with sort-based reference results."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import desc

from lapsewise.operators.capping import cap_report, fit_caps, winsorize
from lapsewise.operators.ranks import compute_exact_quantiles, with_row_numbers
from tests.support import INF, NAN, to_pandas, make_df, collect_sorted_rows


def test_exact_quantiles_match_numpy(spark, any_partitioning):
    rng = np.random.default_rng(1)
    groups = {
        "hot": [0.0, -0.0] * 150 + rng.normal(size=600).round(2).tolist(),
        "narrow": (5 + rng.random(200) * 1e-12).tolist(),
        "single": [7.0],
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, NAN, INF, -INF, None]
    ]
    probabilities = [0, 0.25, 0.5, 0.99, 1]
    values = make_df(spark, [*rows, (None, 1.0)], "g string, value double")
    results_by_group = {
        row.g: row
        for row in compute_exact_quantiles(values, ["g"], probabilities).collect()
    }
    assert {name: row.n for name, row in results_by_group.items()} == {
        name: len(values) for name, values in groups.items()
    }
    for name, values in groups.items():
        assert_allclose(
            results_by_group[name].quantiles,
            np.quantile(values, probabilities),
            rtol=1e-14,
        )


def test_row_numbers_are_contiguous_across_partitions_with_ties(
    spark, any_partitioning
):
    input_pdf = pd.DataFrame({"g": ["hot"] * 400 + list("abcde") * 4, "id": range(420)})
    input_pdf["score"] = np.where(input_pdf.id % 3 == 0, input_pdf.id / 1000, 0.2)
    numbered_df = with_row_numbers(
        make_df(spark, input_pdf.values, "g string, id int, score double"),
        ["g"],
        [desc("score"), "id"],
    )
    result_pdf = to_pandas(numbered_df).sort_values("id", ignore_index=True)
    assert (
        result_pdf.row_no
        == input_pdf.groupby("g").score.rank(method="first", ascending=False)
    ).all()
    assert (result_pdf.group_rows == input_pdf.groupby("g").id.transform("size")).all()


def test_cap_is_an_observed_value_and_equals_max_below_100_rows(spark):
    amounts_df = spark.range(1, 251).selectExpr(
        "double(id) AS a", "IF(id < 100, a, NULL) AS b", "double(NULL) AS c"
    )
    assert fit_caps(amounts_df, ["a", "b", "c"]) == {"a": 248.0, "b": 99.0, "c": None}
    assert collect_sorted_rows(cap_report(amounts_df, ["a", "c"])) == [
        ("a", 250, 248.0, 2, 250.0, pytest.approx(247.51)),
        ("c", 0, None, 0, None, None),
    ]


@pytest.mark.parametrize(
    "value",
    ["id", "49999 - id", "id * 7919 % 50000"],
    ids=["rising", "falling", "mixed"],
)
def test_cap_is_exact_regardless_of_row_order(spark, value):
    amounts_df = spark.range(50_000).selectExpr(
        f"explode(array(double({value}), double('-inf'), double('nan'))) AS a"
    )
    assert fit_caps(amounts_df, ["a"]) == {"a": 49_499.0}


@pytest.mark.parametrize("by", [(), ("g",)])
def test_winsorize_clips_both_tails_and_preserves_nulls(spark, by):
    amounts_df = spark.range(101).selectExpr(
        "'x' AS g", "id", "IF(id = 0, NULL, double(id)) AS a"
    )
    result_pdf = (
        to_pandas(winsorize(amounts_df, ["a"], by, upper=0.29, lower=0.07))
        .set_index("id")
        .sort_index()
    )
    assert_allclose(result_pdf.a, [NAN, *np.clip(np.arange(1, 101), 8, 71)])
    assert list(result_pdf.index[~result_pdf.capped]) == [0, *range(8, 72)]
