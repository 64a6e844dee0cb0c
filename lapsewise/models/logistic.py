"""Ridge logistic regression on a few predictors, using Newton's method over Spark aggregates.

Each scan sums the gradient and the Hessian. About six scans reach the exact minimum, whereas MLlib's
quasi-Newton solver needs a hundred for the same precision.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from lapsewise.frames import aggregate, constant_rows
from lapsewise.functions.numbers import sigmoid, softplus, zero_if_missing
from lapsewise.functions.sql import literal
from lapsewise.schemas import MONITORED_FEATURES, NUMERIC_FEATURES, TARGET_COLUMN

MAX_ITERATIONS = 100
# Convergence is quadratic, so after a step this small the error is about its square.
CONVERGENCE_TOLERANCE = 1e-5

Coefficients = Mapping[int, Sequence[float]]


def linear_predictor(
    coefficients: Coefficients, predictors: Sequence[str], model_id: str = "0"
) -> str:
    """Build a SQL expression for the log-odds under each row's model; null for a model without coefficients."""

    def weighted_sum(values: Sequence[float]) -> str:
        return " + ".join(
            f"{literal(float(b))} * ({x})" for b, x in zip(values, ["1", *predictors])
        )

    cases = " ".join(
        f"WHEN {model} THEN {weighted_sum(values)}"
        for model, values in coefficients.items()
    )
    return f"CASE {model_id} {cases} END" if cases else "CAST(NULL AS DOUBLE)"


def fit_logistic(
    df: DataFrame,
    label: str,
    predictors: Sequence[str],
    model_id: str = "0",
    penalty: float = 1.0,
) -> dict[int, list[float]]:
    """Minimise the summed log loss plus penalty / 2 times the squared weights; the intercept is not penalised.

    Returns the intercept and weights of each model whose data contains both labels. The `model_id` expression
    assigns rows to a small number of models, which are all fitted in the same scans.
    """
    n_terms = len(predictors) + 1
    design_df = df.selectExpr(
        f"{model_id} AS model",
        f"{label} AS y",
        *(f"double({x}) AS x{i}" for i, x in enumerate(["1", *predictors])),
    )
    ridge = np.diag([0.0] + [penalty] * (n_terms - 1))
    upper_indices = np.triu_indices(n_terms)
    agg_exprs = (
        f"sum({softplus('z')} - y * z) AS loss",
        f"array({', '.join(f'sum((p - y) * x{i})' for i in range(n_terms))}) AS gradient",
        f"array({', '.join(f'sum(p * (1 - p) * x{i} * x{j})' for i, j in zip(*upper_indices))}) AS hessian",
    )

    base_rates = aggregate(design_df, ["model"], "avg(y)").collect()
    candidates = {
        model: np.eye(n_terms)[0] * math.log(rate / (1 - rate))
        for model, rate in base_rates
        if 0 < rate < 1
    }
    best = {
        model: (math.inf, initial_beta) for model, initial_beta in candidates.items()
    }
    converged = {}
    for _ in range(MAX_ITERATIONS):
        if not candidates:
            return converged
        z = linear_predictor(candidates, [f"x{i}" for i in range(1, n_terms)], "model")
        scored = design_df.selectExpr("*", f"{z} AS z").selectExpr(
            "*", f"{sigmoid('z')} AS p"
        )
        for totals in (
            aggregate(scored, ["model"], *agg_exprs)
            .filter("loss IS NOT NULL")
            .collect()
        ):
            beta = candidates.pop(totals.model)
            loss, (best_loss, best_beta) = (
                totals.loss + beta @ ridge @ beta / 2,
                best[totals.model],
            )
            if loss > best_loss * (1 + 1e-9):
                candidates[totals.model] = (beta + best_beta) / 2
                continue
            best[totals.model] = loss, beta
            hessian = np.zeros((n_terms, n_terms))
            hessian[upper_indices] = hessian.T[upper_indices] = totals.hessian
            step = np.linalg.solve(hessian + ridge, totals.gradient + ridge @ beta)
            if np.abs(step).max() < CONVERGENCE_TOLERANCE:
                converged[totals.model] = (beta - step).tolist()
            else:
                candidates[totals.model] = beta - step
    raise ArithmeticError(
        f"The logistic fit did not converge in {MAX_ITERATIONS} scans."
    )


def coefficient_table(
    df: DataFrame, label: str, predictors: Mapping[str, str]
) -> DataFrame:
    """Return one row for the intercept and each named predictor; coefficients are null unless both labels occur."""
    terms = ["intercept", *predictors]
    values = fit_logistic(df, label, list(predictors.values())).get(
        0, [None] * len(terms)
    )
    return constant_rows(
        df.sparkSession,
        list(zip(terms, values)),
        {"term": "string", "coefficient": "double"},
    )


def quick_churn_coefficients(accounts: DataFrame) -> DataFrame:
    """Estimate the effect of each numeric first-month feature on the log-odds of quick churn."""
    return coefficient_table(
        accounts,
        TARGET_COLUMN,
        {name: zero_if_missing(name) for name in NUMERIC_FEATURES},
    )


def monthly_hazard_coefficients(accounts: DataFrame) -> DataFrame:
    """Estimate the effect of tenure and first-month amounts on the log-odds of the monthly churn hazard.

    Each account contributes one row per month up to its duration, so active (right-censored) accounts count for
    the months observed so far. These rows are generated within each scan and never stored or shuffled.
    """
    account_months = accounts.selectExpr("*", "explode(sequence(0, duration)) AS t")
    predictors = {
        "month_zero": "int(t = 0)",
        "log_month": "log1p(t)",
        **{name: zero_if_missing(name) for name in MONITORED_FEATURES},
    }
    return coefficient_table(
        account_months, "int(t = duration AND event = 1)", predictors
    )
