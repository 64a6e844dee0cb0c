"""Backtest a model trained at a past cutoff on the cohorts that started afterwards."""

import datetime as dt

from pyspark.sql import DataFrame

from lapsewise.frames import assign, lookup_side
from lapsewise.functions.numbers import exceeds
from lapsewise.functions.sql import literal, typed_literal
from lapsewise.models.classifier import ChurnClassifier
from lapsewise.operators import cleaning
from lapsewise.operators.accuracy import accuracy
from lapsewise.operators.capping import apply_caps
from lapsewise.operators.features import first_month_accounts, training_accounts
from lapsewise.operators.health import HealthThresholds
from lapsewise.operators.lifetimes import IS_MATURE
from lapsewise.schemas import TARGET_COLUMN
from lapsewise.workspace import concurrently, materialize


def backtest(
    raw: DataFrame, cutoff: dt.date, params: dict | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the scored accounts that started at or after `cutoff`, and metrics for their mature monthly cohorts.

    To avoid leakage, the training data's cleaning, caps, labels and categories use only activity before the cutoff.
    An account has a `label` once its cohort is old enough for all quick churn to have been observed.
    """
    train_df, caps = training_accounts(
        raw.filter(f"activity_month < {literal(cutoff)}")
    )
    model, features_df = concurrently(
        raw.sparkSession,
        lambda: ChurnClassifier(params=params, amount_caps=caps).fit(train_df),
        lambda: first_month_accounts(apply_caps(cleaning.tenured_rows(raw), caps)),
    )
    benchmark, (scored, cohort_metrics) = concurrently(
        raw.sparkSession,
        lambda: model.training_metrics(train_df),
        lambda: _score_and_evaluate(
            model, features_df.filter(f"first_month >= {literal(cutoff)}")
        ),
    )
    cohort_auc = lookup_side(
        cohort_metrics.selectExpr("first_month", "auc_roc AS cohort_auc")
    )
    benchmark_cols = {
        "n_train": typed_literal(benchmark["n_train"], "BIGINT"),
        "benchmark_auc": typed_literal(benchmark["auc_roc"], "DOUBLE"),
    }
    degraded_expr = f"{exceeds('(benchmark_auc - cohort_auc)', HealthThresholds.auc_drop)} AS degraded"
    accounts = assign(scored.join(cohort_auc, "first_month", "left"), benchmark_cols)
    return (
        accounts.selectExpr(
            *scored.columns, *benchmark_cols, "cohort_auc", degraded_expr
        ),
        cohort_metrics,
    )


def _score_and_evaluate(
    model: ChurnClassifier, accounts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the accounts with their `label` and `score`, and the accuracy metrics per cohort."""
    label_expr = f"IF({IS_MATURE}, {TARGET_COLUMN}, NULL) AS label"
    scored = materialize(
        model.score(accounts).selectExpr(
            "account_id", "first_month", label_expr, "score"
        )
    )
    return scored, materialize(accuracy(scored, ["first_month"]))
