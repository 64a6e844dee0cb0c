"""Tests that sketch estimates are exact on small edge-case inputs and within tolerance on a large group."""

import pytest

from lapsewise.operators import sketches
from lapsewise.schemas import ACTIVITY_SCHEMA
from tests.support import INF, NAN, activity, make_df, month, collect_sorted_rows


def test_quantiles_skip_invalid_values_and_empty_columns(spark):
    rows = [
        activity(1, month(1), total_deposit=value, total_ngr=NAN)
        for value in (1, 2, 3, 4, NAN, INF, -INF, None)
    ]
    rows.append(activity(1, month(1), partner_id=None))
    quantiles_df = sketches.estimate_amount_quantiles(
        make_df(spark, rows, ACTIVITY_SCHEMA), columns=["total_deposit", "total_ngr"]
    )
    assert collect_sorted_rows(quantiles_df) == [
        ("P", "total_deposit", pct, 4, i)
        for i, pct in enumerate((25, 50, 75, 99), start=1)
    ]


def test_account_is_retained_for_two_calendar_months_after_activity(spark):
    rows = [
        activity(1, month(1)),
        activity(1, month(1)),
        activity(2, month(3)),
        activity(2, month(4)),
    ]
    rows += [
        activity(3, month(2), total_deposit=NAN, total_handle=0),
        activity(None, month(2)),
        activity(4, None),
    ]
    assert collect_sorted_rows(
        sketches.estimate_active_accounts(make_df(spark, rows, ACTIVITY_SCHEMA))
    ) == [
        ("P", month(1), 2, 1, 1),
        ("P", month(3), 1, 1, 2),
        ("P", month(4), 1, 1, 1),
    ]


def test_estimates_for_large_partner_are_within_tolerance(spark):
    df = spark.range(300_000).selectExpr(
        "id * 7919 % 300000 AS account_id",
        "'P' AS partner_id",
        "make_date(2024, 1 + id % 2, 1) AS activity_month",
        "double(account_id) AS total_deposit",
        "1D AS total_handle",
    )
    quantiles = dict(
        sketches.estimate_amount_quantiles(df, columns=["total_deposit"])
        .select("pct", "estimate")
        .collect()
    )
    assert quantiles == pytest.approx(
        {pct: 3000 * pct for pct in (25, 50, 75, 99)}, abs=300
    )
    february = (
        sketches.estimate_active_accounts(df)
        .filter("month(activity_month) = 2")
        .first()
    )
    assert (february.month_accounts, february.retained_accounts) == pytest.approx(
        (150_000, 300_000), rel=0.03
    )
