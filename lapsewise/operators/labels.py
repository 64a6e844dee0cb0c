"""Label backfill and coverage for stored predictions, whose outcomes arrive months after scoring."""

from pyspark.sql import DataFrame

from lapsewise.frames import aggregate, assign, lookup_side, with_known
from lapsewise.operators.lifetimes import IS_SETTLED


def with_settled_labels(predictions: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Backfill null labels for accounts with a final outcome. Returns all rows; `filled` flags the backfilled ones."""
    outcomes = lookup_side(
        lifetimes.filter(IS_SETTLED).selectExpr("account_id", "quick_churn AS _outcome")
    )
    column_exprs = {
        "label": "coalesce(label, _outcome)",
        "filled": "label IS NULL AND _outcome IS NOT NULL",
    }
    return assign(predictions.join(outcomes, "account_id", "left"), column_exprs).drop(
        "_outcome"
    )


def compute_label_coverage(predictions: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Count labelled and unlabelled predictions per partner and scoring month.

    Unlabelled rows are `overdue` if the account's outcome is final, `pending` if it is not, and `unmatched`
    if the account is missing from `lifetimes`.
    """
    group_cols = ["partner_id", "score_month"]
    df = with_known(predictions, ["partner_id"]).selectExpr(
        "partner_id",
        "trunc(CAST(score_ts AS DATE), 'month') AS score_month",
        "label IS NOT NULL AS has_label",
        "IF(label IS NULL, account_id, NULL) AS account_id",
    )
    # Pre-aggregate to limit join skew: a frequently scored account contributes one row per partner and month.
    counts = aggregate(df, df.columns, "count(*) AS n")
    accounts = lifetimes.selectExpr("account_id", f"{IS_SETTLED} AS settled")
    return aggregate(
        counts.join(accounts, "account_id", "left"),
        group_cols,
        "sum(n) AS n_rows",
        "sum(IF(has_label, n, 0)) AS labelled",
        "sum(IF(settled, n, 0)) AS overdue",
        "sum(IF(NOT settled, n, 0)) AS pending",
        "sum(IF(NOT has_label AND settled IS NULL, n, 0)) AS unmatched",
    ).selectExpr("*", "labelled / n_rows AS labelled_share")
