"""Marketing-facing views of served scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from lapsewise.frames import aggregate
from lapsewise.functions.numbers import is_probability, predicted_label
from lapsewise.operators.ranks import with_row_numbers, floor_share_expr

TOP_RISK_FRACTION = 0.1

_HAS_PARTNER = "partner_id != ''"
_IS_PUBLISHABLE = f"({_HAS_PARTNER} AND {is_probability('score')})"


def get_daily_scores(predictions: DataFrame) -> DataFrame:
    """Return the latest `churn_prob` per day, partner and account, breaking timestamp ties by highest score."""
    key_cols = ["score_date", "partner_id", "account_id"]
    publishable = predictions.filter(_IS_PUBLISHABLE).withColumn(
        "score_date", expr("CAST(score_ts AS DATE)")
    )
    latest = aggregate(
        publishable, key_cols, "max(struct(score_ts, score AS churn_prob)) AS latest"
    )
    return latest.selectExpr(*key_cols, "latest.*")


def get_unpublishable_scores(predictions: DataFrame) -> DataFrame:
    """Return the rows that `get_daily_scores` rejects, with a `reason` column."""
    reason_expr = f"IF({_HAS_PARTNER}, 'invalid score', 'no partner') AS reason"
    return predictions.filter(f"{_IS_PUBLISHABLE} IS NOT TRUE").selectExpr(
        "*", reason_expr
    )


def get_latest_scores(predictions: DataFrame) -> DataFrame:
    """Return each account's latest valid score. Ties are broken by value, so arrival order does not matter."""
    latest = aggregate(
        predictions.filter(is_probability("score")),
        ["account_id"],
        "max(struct(score_ts, score, partner_id, state)) AS latest",
    )
    return latest.selectExpr("account_id", "latest.*").selectExpr(
        "account_id",
        "partner_id",
        "state",
        "score_ts",
        "score",
        f"{predicted_label('score')} AS predicted",
    )


def get_top_risk_accounts(
    daily_scores: DataFrame, share: float = TOP_RISK_FRACTION
) -> DataFrame:
    """Return the top ceil(n * share) `get_daily_scores` rows per day and partner; ties go to the lower account ID."""
    columns = ["score_date", "partner_id", "account_id", "churn_prob"]
    ranked = with_row_numbers(
        daily_scores.select(*columns), columns[:2], [desc("churn_prob"), "account_id"]
    )
    top_risk = ranked.filter(
        f"row_no <= group_rows - {floor_share_expr('group_rows', 1 - share)}"
    )
    return top_risk.selectExpr(
        *columns, "row_no AS risk_rank", "group_rows AS n_scored"
    )
