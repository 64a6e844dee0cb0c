"""Per-account survival curves from a boosted-tree model of the monthly churn hazard.

The hazard is piecewise constant over periods of one or more months. Each account therefore contributes
one training row per period it reached, weighted by the months it survived, plus an event row if it
churned. Censored accounts have no event row.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from lapsewise.frames import assign
from lapsewise.functions.sql import literal
from lapsewise.models.boosting import BoostedModel, Inputs, fit_boosted_model
from lapsewise.models.trees import BoostingParams
from lapsewise.operators.survival import (
    EVALUATION_HORIZONS,
    HORIZON_MONTHS,
    churned_by_expr,
)
from lapsewise.schemas import NUMERIC_FEATURES
from lapsewise.workspace import materialize

# Half-open [start, stop) month intervals. They are shortest where most churn occurs.
PERIODS = tuple(pairwise((0, 1, 2, 3, 4, 7, 13, 25, HORIZON_MONTHS + 1)))
HAZARD_PARAMS = BoostingParams(
    n_estimators=80, max_depth=3, learning_rate=0.3, min_child_weight=10.0
)

_INPUTS = Inputs(numeric=("period_start", *NUMERIC_FEATURES))


def fit_hazard(
    accounts: DataFrame, params: BoostingParams = HAZARD_PARAMS
) -> BoostedModel:
    """Fit the hazard model on accounts with first-month features, `duration` and `event`."""
    outcomes_expr = """array(
        (0 AS churned, least(duration + 1 - event, period[1]) - period[0] AS months),
        (1 AS churned, int(event = 1 AND duration >= period[0] AND duration < period[1]) AS months))"""
    exposure = (
        accounts.selectExpr("*", f"explode({literal(PERIODS)}) AS period")
        .selectExpr("*", "period[0] AS period_start", f"inline({outcomes_expr})")
        .filter("months > 0")
    )
    return fit_boosted_model(exposure, _INPUTS, "churned", params, weight="months")


def predict_survival_curves(
    accounts: DataFrame, hazard_model: BoostedModel, keep_columns: Sequence[str]
) -> DataFrame:
    """Return `keep_columns`, a `survival` array for months 0 to 60, and `expected_months` within that horizon."""
    for start, _ in PERIODS:
        accounts = hazard_model.with_encoded(
            assign(accounts, {"period_start": str(start)}), f"features_{start}"
        )
    # Score all periods in one projection so that each task needs only one Python worker.
    hazards = {
        f"chance_{start}": hazard_model.ensemble.probability(
            accounts[f"features_{start}"]
        )
        for start, _ in PERIODS
    }
    rate_exprs = [
        f"-log1p(-least(chance_{start}, 1 - 1e-12)) AS rate_{start}"
        for start, _ in PERIODS
    ]
    survival_exprs, cumulative_hazard = [], "0D"
    for start, stop in PERIODS:
        months = literal(range(1, stop - start + 1))
        survival_exprs.append(
            f"transform({months}, m -> exp(-({cumulative_hazard} + m * rate_{start})))"
        )
        cumulative_hazard += f" + {stop - start} * rate_{start}"
    expected_months_expr = (
        f"aggregate(slice(survival, 1, {HORIZON_MONTHS}), 1D, (total, s) -> total + s)"
    )
    return (
        materialize(
            accounts.withColumns(hazards).selectExpr(*keep_columns, *rate_exprs)
        )
        .selectExpr(*keep_columns, f"concat({', '.join(survival_exprs)}) AS survival")
        .selectExpr("*", f"{expected_months_expr} AS expected_months")
    )


def brier_against_baseline(
    curves: DataFrame,
    baseline: Sequence[float],
    horizons: Sequence[int] = EVALUATION_HORIZONS,
) -> DataFrame:
    """Return the Brier scores of the per-account curves and of a shared baseline curve at each horizon."""

    def build_scores_expr(month: int) -> str:
        model_brier, baseline_brier = (
            f"avg(pow({churned_by_expr(str(month))} - (1 - {survival}), 2))"
            for survival in (f"survival[{month}]", literal(baseline[month]))
        )
        return f"({month} AS horizon, {model_brier} AS brier, {baseline_brier} AS baseline_brier)"

    return curves.selectExpr(
        f"array({', '.join(map(build_scores_expr, horizons))}) AS scores"
    ).selectExpr("inline(scores)")
