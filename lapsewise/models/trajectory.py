"""Near-term churn prediction for current players, based on their full activity history."""

from pyspark.sql import DataFrame

from lapsewise.frames import aggregate, summarize
from lapsewise.functions.dates import month_index
from lapsewise.functions.sql import typed_literal
from lapsewise.models.boosting import Inputs, fit_boosted_model
from lapsewise.models.trees import BoostingParams
from lapsewise.operators.lifetimes import CHURN_INACTIVITY_MONTHS
from lapsewise.operators.splits import with_holdout
from lapsewise.workspace import materialize

TRAJECTORY_PARAMS = BoostingParams(n_estimators=150, max_depth=3, min_child_weight=10.0)
RECENT_MONTHS = 6

# Log transforms of the uncapped amounts. Caps are fitted on all months, so they would leak future data.
_AMOUNT_COLUMNS = ("total_deposit_log", "total_handle_log", "total_ngr_log")


def _timeline_features() -> dict[str, str]:
    """Build feature expressions over `past`, the array of an account's months up to `cutoff`, latest first."""

    def sum_over_history(term: str) -> str:
        return f"aggregate(past, 0D, (total, m) -> total + {term})"

    months_observed = "cutoff - element_at(past, -1).month + 1"
    features = {
        "months_silent": "cutoff - past[0].month",
        "months_known": months_observed,
        "active_months": "size(past)",
        "active_share": f"size(past) / ({months_observed})",
        "recent_active_months": sum_over_history(
            f"int(cutoff - m.month < {RECENT_MONTHS})"
        ),
        "losing_share": f"{sum_over_history('int(m.total_ngr_log > 0)')} / size(past)",
    }
    for amount in _AMOUNT_COLUMNS:
        latest = f"past[0].{amount}"
        mean = f"{sum_over_history(f'm.{amount}')} / size(past)"
        features |= {
            f"{amount}_latest": latest,
            f"{amount}_usual": mean,
            f"{amount}_change": f"{latest} - {mean}",
        }
        for lag in range(RECENT_MONTHS):
            features[f"{amount}_{lag}"] = (
                f"coalesce(try_element_at(by_month, cutoff - {lag}).{amount}, 0D)"
            )
    return features


def build_timeline_examples(cleaned: DataFrame) -> DataFrame:
    """Build a labelled example for each account that had not churned at the cutoff.

    The cutoff is three months before the latest month. Features use only months up to the cutoff, and
    `churned` is 1 if the account has no rows after it.
    """
    amount_fields = ", ".join(
        f"coalesce({name}, 0D) AS {name}" for name in _AMOUNT_COLUMNS
    )
    months_expr = f"sort_array(collect_list(struct({month_index('activity_month')} AS month, {amount_fields})), false)"
    accounts = materialize(
        aggregate(cleaned, ["account_id"], f"{months_expr} AS months")
    )
    cutoff = typed_literal(
        summarize(accounts, f"max(months[0].month) - {CHURN_INACTIVITY_MONTHS}")[0],
        "INT",
    )
    features = [
        f"{expression} AS {name}" for name, expression in _timeline_features().items()
    ]
    return (
        accounts.selectExpr(
            "*",
            f"{cutoff} AS cutoff",
            f"filter(months, m -> m.month <= {cutoff}) AS past",
        )
        .filter(f"cutoff - get(past, 0).month < {CHURN_INACTIVITY_MONTHS}")
        .selectExpr("*", "map_from_arrays(past.month, past) AS by_month")
        .selectExpr(
            "account_id", "int(size(past) = size(months)) AS churned", *features
        )
    )


def trajectory_scores(
    cleaned: DataFrame, params: BoostingParams = TRAJECTORY_PARAMS
) -> DataFrame:
    """Fit boosted trees on a stratified training split of `build_timeline_examples`, then score all examples."""
    inputs = Inputs(numeric=tuple(_timeline_features()), categorical=())
    examples = with_holdout(materialize(build_timeline_examples(cleaned)), "churned")
    scored = fit_boosted_model(
        examples.filter("NOT is_test"), inputs, "churned", params
    ).with_score(examples)
    return scored.select("account_id", "months_silent", "churned", "is_test", "score")
