"""Retention curves and their evaluation.

Lifetimes are whole months, so each estimator first aggregates accounts by duration. After that, a group's
row count is bounded by the number of months, regardless of how many accounts it contains.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, product

from lapsewise.frames import aggregate, fill_steps, lookup_side, with_known
from lapsewise.functions.numbers import ratio_or_zero
from lapsewise.functions.sql import (
    CUMULATIVE_FRAME,
    FULL_PARTITION_FRAME,
    literal,
    over,
)
from lapsewise.operators.lifetimes import IS_SETTLED, build_account_lifetimes

HORIZON_MONTHS = 60
EVALUATION_HORIZONS = (1, 3, 6, 12)

_TOTAL_NGR_EXPR = "coalesce(sum(total_ngr), 0D) AS ngr"


def compute_kaplan_meier(
    lifetimes: DataFrame,
    by: Sequence[str] = (),
    horizon: int = HORIZON_MONTHS,
    extend: bool = False,
) -> DataFrame:
    """Compute each group's survival curve (Kaplan and Meier, 1958), with one row per month up to `horizon`.

    With `extend`, the curve continues to the longest duration. Churn in month 0 is included, so a curve can
    start below 1. The last value is carried forward once no accounts are at risk.
    """
    overflow_month = horizon + 1
    month_expr = (
        "greatest(duration, 0)"
        if extend
        else f"least(greatest(duration, 0), {overflow_month})"
    )
    counts = aggregate(
        with_known(lifetimes, [*by, "duration"]).selectExpr(
            *by, f"CAST({month_expr} AS INT) AS month", "event"
        ),
        [*by, "month"],
        "count_if(event = 1) AS events",
        "count_if(event = 0) AS censored",
    )
    month_sequence = f"sequence(0, greatest({overflow_month}, array_max(observed)))"
    total_accounts = f"sum(events + censored) {over(by, 'month', FULL_PARTITION_FRAME)}"
    prior_exits = f"sum(events + censored) {over(by, 'month', CUMULATIVE_FRAME)} - events - censored"
    monthly_survival = expr(f"1 - {ratio_or_zero('events', 'at_risk')}")
    curve = (
        fill_steps(counts, by, "month", month_sequence, zero=["events", "censored"])
        .selectExpr(
            *by,
            "month",
            f"{total_accounts} - ({prior_exits}) AS at_risk",
            "events",
            "censored",
        )
        .withColumn(
            "survival_prob",
            product(monthly_survival).over(Window.partitionBy(*by).orderBy("month")),
        )
    )
    return curve if extend else curve.filter(f"month <= {horizon}")


def with_median_lifetime(curves: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `median_lifetime`: the first month with survival at or below 0.5, or null if there is none."""
    candidate = "IF(survival_prob <= 0.5D + 1e-9D, month, NULL)"
    return curves.selectExpr(
        "*",
        f"min({candidate}) {over(by, 'month', FULL_PARTITION_FRAME)} AS median_lifetime",
    )


def fit_survival_curve(lifetimes: DataFrame) -> list[float]:
    """Fit the overall survival curve and return one probability per month, through the longest duration."""
    curve = compute_kaplan_meier(lifetimes, extend=True).select(
        "month", "survival_prob"
    )
    return [probability for _, probability in sorted(curve.collect())]


def survival_at_expr(curve: Sequence[float], month: str) -> str:
    """Build a SQL expression that evaluates a fitted curve at `month`, as a step function that is 1 before month 0."""
    lookup_expr = f"{literal(curve)}[CAST(least({month}, {len(curve) - 1}) AS INT)]"
    return f"CASE WHEN {month} >= 0 THEN {lookup_expr} WHEN {month} < 0 THEN 1D END"


def compute_conditional_churn(
    lifetimes: DataFrame,
    curve: Sequence[float],
    horizons: Sequence[int] = EVALUATION_HORIZONS,
) -> DataFrame:
    """Compute each censored account's probability of churning within each horizon, given its survival so far."""
    return (
        lifetimes.filter("event = 0")
        .selectExpr(
            "account_id", f"explode({literal(horizons)}) AS horizon", "duration"
        )
        .selectExpr(
            "*",
            f"{survival_at_expr(curve, 'duration')} AS survival_now",
            f"{survival_at_expr(curve, 'duration + horizon')} AS survival_then",
        )
        .selectExpr("*", "1 - try_divide(survival_then, survival_now) AS churn_prob")
    )


def churned_by_expr(month: str) -> str:
    """Build the Brier score outcome expression: 1 if churned by `month`. Accounts censored earlier count as 0."""
    return f"CAST(event = 1 AND duration <= {month} AS INT)"


def compute_horizon_brier(
    lifetimes: DataFrame,
    curve: Sequence[float],
    by: Sequence[str] = (),
    horizons: Sequence[int] = EVALUATION_HORIZONS,
) -> DataFrame:
    """Compute the Brier score (mean squared error) of one curve's churn predictions per group and horizon."""
    counts = aggregate(
        with_known(lifetimes, by), [*by, "duration", "event"], "count(*) AS n"
    )
    outcomes = counts.selectExpr(
        "*", f"explode({literal(horizons)}) AS horizon"
    ).selectExpr(
        "*",
        f"{churned_by_expr('horizon')} AS outcome",
        f"1 - {survival_at_expr(curve, 'horizon')} AS predicted",
    )
    return aggregate(
        outcomes,
        [*by, "horizon"],
        "sum(n) AS accounts",
        "max(predicted) AS predicted",
        "sum(n * outcome) / sum(n) AS observed",
        "sum(n * pow(outcome - predicted, 2)) / sum(n) AS brier",
    )


def lifetime_value(
    cleaned: DataFrame, by: Sequence[str] = ("partner_id",)
) -> DataFrame:
    """Compute each group's lifetime value: expected months within the horizon times revenue per account-month."""
    return _compute_group_lifetime_values(
        build_account_lifetimes(cleaned, by, totals=[_TOTAL_NGR_EXPR]), by
    )


def compute_expected_player_values(
    cleaned: DataFrame, latest_scores: DataFrame
) -> DataFrame:
    """Compute each player's expected revenue: quick-churn and retained lifetime values, weighted by the latest score.

    Lifetime values come from the partner's settled accounts, falling back to all settled accounts if it has none.
    """
    settled = build_account_lifetimes(
        cleaned, ["partner_id"], totals=[_TOTAL_NGR_EXPR]
    ).filter(IS_SETTLED)
    labels = {"value_if_quick": 1, "value_if_staying": 0}
    overall_ltv = dict(
        _compute_group_lifetime_values(settled, ["quick_churn"])
        .select("quick_churn", "lifetime_value")
        .collect()
    )
    pivot_exprs = [
        f"max(IF(quick_churn = {label}, lifetime_value, NULL)) AS {name}"
        for name, label in labels.items()
    ]
    partner_ltv = aggregate(
        _compute_group_lifetime_values(settled, ["partner_id", "quick_churn"]),
        ["partner_id"],
        *pivot_exprs,
    )
    ltv_exprs = [
        f"coalesce({name}, {literal(overall_ltv.get(label))}) AS {name}"
        for name, label in labels.items()
    ]
    return (
        latest_scores.join(lookup_side(partner_ltv), "partner_id", "left")
        .selectExpr("account_id", "partner_id", "score_ts", "score", *ltv_exprs)
        .selectExpr(
            "*",
            "score * value_if_quick + (1 - score) * value_if_staying AS expected_value",
        )
    )


def _compute_group_lifetime_values(
    lifetimes: DataFrame, by: Sequence[str]
) -> DataFrame:
    revenue = aggregate(
        lifetimes,
        by,
        "count(*) AS accounts",
        "sum(ngr) / sum(duration + 1) AS monthly_ngr",
    )
    curves = compute_kaplan_meier(lifetimes, by, HORIZON_MONTHS - 1)
    expected_months = aggregate(curves, by, "1 + sum(survival_prob) AS expected_months")
    return expected_months.join(revenue, list(by)).selectExpr(
        *by,
        "accounts",
        "expected_months",
        "monthly_ngr",
        "expected_months * monthly_ngr AS lifetime_value",
    )


def fit_weibull(lifetimes: DataFrame, by: Sequence[str] = ("partner_id",)) -> DataFrame:
    """Fit a Weibull distribution per group by maximum likelihood, using duration + 1 as the right-censored time.

    The optimal scale for a given shape has a closed form, and the derivative of the profile log-likelihood
    decreases with the shape, so bisection on ln(shape) finds the unique maximum. The fit is null unless
    churn occurs at two or more distinct durations, which guarantees that the maximum exists.
    """
    counts = aggregate(
        with_known(lifetimes, by),
        [*by, "duration"],
        "count(*) AS n",
        "sum(event) AS churned",
    )
    group_stats = aggregate(
        counts.selectExpr("*", "ln(duration + 1) AS log_t"),
        by,
        "sum(n) AS accounts",
        "sum(churned) AS events",
        "count_if(churned > 0) >= 2 AS identified",
        "try_divide(sum(churned * log_t), sum(churned)) AS mean_log_t",
        "max(log_t) AS longest",
        "sort_array(collect_list((log_t, n))) AS times",
    )

    def power_sum_expr(shape: str, factor: str = "1") -> str:
        """Build the sum of t^shape * factor, with times normalized by the maximum to avoid overflow."""
        term = f"t.n * exp({shape} * (t.log_t - longest)) * {factor}"
        return f"aggregate(times, 0D, (total, t) -> total + {term})"

    gradient = f"exp(-x) + mean_log_t - {power_sum_expr('exp(x)', 't.log_t')} / {power_sum_expr('exp(x)')}"
    log_shape = f"aggregate(sequence(0, 55), 0D, (x, i) -> x + signum({gradient}) * 8 / pow(2, i))"
    return (
        group_stats.selectExpr("*", f"IF(identified, exp({log_shape}), NULL) AS shape")
        .selectExpr(
            "*",
            f"longest + ln(try_divide({power_sum_expr('shape')}, events)) / shape AS log_scale",
        )
        .selectExpr(
            *by,
            "accounts",
            "events",
            "shape",
            "exp(log_scale) AS scale",
            "events * (ln(shape) - shape * log_scale + (shape - 1) * mean_log_t - 1) AS log_likelihood",
        )
    )
