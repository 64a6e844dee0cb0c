"""Harrell's concordance index, computed exactly without a pairwise self-join of accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lapsewise.frames import aggregate, fill_steps, stacked, summarize
from lapsewise.functions.numbers import is_probability
from lapsewise.functions.sql import literal
from lapsewise.operators.ranks import with_running_totals
from lapsewise.workspace import materialize

_COUNT_COLUMNS = ("accounts", "pairs", "concordant", "tied")


def concordance(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the fraction of comparable pairs in which the account that churned first has the lower `value`.

    Each account gets an integer time index (`moment`) that orders by `duration`, with churned accounts
    before censored ones. A pair is comparable if the earlier account churned. Two distinct indices have
    exactly one highest differing bit, so bisecting the time axis bit by bit covers each pair once, across
    the early and late halves of one block. A running total over `value` then counts the pairs in each
    block. The cost is O(accounts * log(max duration)).

    Pair counts use decimal arithmetic. A count that overflows a bigint is reported as null.
    """
    time_indexed = scored.filter("NOT isnan(value) AND value IS NOT NULL").selectExpr(
        *by, "value", "2 * duration + 1 - event AS moment"
    )
    account_counts = materialize(
        aggregate(time_indexed, time_indexed.columns, "count(*) AS n")
    )
    n_bits = (summarize(account_counts, "max(moment)")[0] or 1).bit_length()
    block_halves = account_counts.selectExpr(
        "*", f"explode({literal(range(n_bits))}) AS level"
    ).selectExpr(
        *by,
        "level",
        "shiftright(moment, level + 1) AS block",
        "value",
        "IF(getbit(moment, level) = 0 AND moment % 2 = 0, n, 0) AS early",
        "IF(getbit(moment, level) = 1, n, 0) AS late",
    )
    block_key = [*by, "level", "block"]
    block_counts = aggregate(
        block_halves.filter("early + late > 0"),
        [*block_key, "value"],
        "sum(early) AS early",
        "sum(late) AS late",
    )

    def count_pairs(late_expr: str) -> str:
        return f"coalesce(sum(CAST(early AS DECIMAL(18)) * CAST({late_expr} AS DECIMAL(18))), 0)"

    totals = aggregate(
        with_running_totals(block_counts, block_key, "value", ["late"]),
        by,
        "coalesce(sum(IF(level = 0, early + late, 0)), 0) AS accounts",
        f"{count_pairs('late_total')} AS pairs",
        f"{count_pairs('late_total - late_upto')} AS concordant",
        f"{count_pairs('late')} AS tied",
    )
    return totals.selectExpr(
        *by,
        *(f"try_cast({name} AS BIGINT) AS {name}" for name in _COUNT_COLUMNS),
        "try_divide(double(concordant) + double(tied) / 2, double(pairs)) AS concordance",
    )


def compare_scorers(accounts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute the concordance index of three predictors: first deposit, first handle and first served score.

    `accounts` contains lifetimes with first-month amounts. The served score is negated because it predicts
    churn rather than survival.
    """
    first_scores = aggregate(
        predictions.filter(is_probability("score")),
        ["account_id"],
        "min(struct(score_ts, -score AS negated)).negated AS served_score",
    )
    scorers = {
        "first_deposit": "total_deposit",
        "first_handle": "total_handle",
        "served_score": "served_score",
    }
    scored = stacked(
        accounts.join(first_scores, "account_id", "left"),
        scorers,
        ["duration", "event"],
        "scorer",
    )
    return fill_steps(
        concordance(scored, ["scorer"]),
        [],
        "scorer",
        literal(list(scorers)),
        zero=_COUNT_COLUMNS,
    )
