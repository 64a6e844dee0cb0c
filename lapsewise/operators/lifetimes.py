"""Account lifetimes and churn labels.

An account has churned if it has been inactive for at least `CHURN_INACTIVITY_MONTHS` as of the snapshot, the
latest month in the data. Inactivity followed by reactivation does not count as churn. Quick churn is churn
with a lifetime of at most `QUICK_CHURN_MONTHS`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lapsewise.frames import aggregate, summarize, with_known
from lapsewise.functions.dates import calendar_months
from lapsewise.functions.sql import quote_columns, typed_literal
from lapsewise.schemas import SEGMENT_KEY
from lapsewise.workspace import materialize

CHURN_INACTIVITY_MONTHS = 3
QUICK_CHURN_MONTHS = 3

SPAN_COLUMNS = ("account_id", *SEGMENT_KEY, "first_month", "last_month", "duration")

# A label can still change from 0 to 1 until the account churns or its lifetime exceeds the quick-churn period.
IS_SETTLED = f"(event = 1 OR duration > {QUICK_CHURN_MONTHS})"
# The account's monthly cohort is old enough for all of its quick churn to have been observed.
IS_MATURE = f"({calendar_months('first_month', 'last_month')} + months_silent >= {QUICK_CHURN_MONTHS + CHURN_INACTIVITY_MONTHS})"


def compute_account_spans(
    cleaned: DataFrame,
    first_value_cols: Sequence[str] = SEGMENT_KEY,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Return one row per account with its first and last month and its `duration` in months.

    `first_value_cols` are taken from the account's earliest row, even if null. `totals` are additional
    aggregate expressions.
    """
    spans = aggregate(
        cleaned,
        ["account_id"],
        f"min_by(struct({quote_columns(first_value_cols)}), activity_month) AS _first",
        "min(activity_month) AS first_month",
        "max(activity_month) AS last_month",
        "max(months_active) AS duration",
        *totals,
    )
    return spans.selectExpr("account_id", "_first.*", *spans.columns[2:])


def add_churn_labels(
    spans: DataFrame,
    inactivity_months: int = CHURN_INACTIVITY_MONTHS,
    quick_churn_months: int = QUICK_CHURN_MONTHS,
) -> DataFrame:
    """Add `months_silent`, `event` and `quick_churn`. Eagerly scans `spans` once to find the snapshot date."""
    snapshot = typed_literal(summarize(spans, "max(last_month)")[0], "DATE")
    recency_expr = calendar_months("last_month", snapshot)
    return spans.selectExpr(
        "*",
        f"{recency_expr} AS months_silent",
        f"CAST({recency_expr} >= {inactivity_months} AS INT) AS event",
        f"CAST({recency_expr} >= {inactivity_months} AND duration <= {quick_churn_months} AS INT) AS quick_churn",
    )


def build_account_lifetimes(
    cleaned: DataFrame,
    first_value_cols: Sequence[str] = SEGMENT_KEY,
    totals: Sequence[str] = (),
    inactivity_months: int = CHURN_INACTIVITY_MONTHS,
    quick_churn_months: int = QUICK_CHURN_MONTHS,
) -> DataFrame:
    """Return each account's span and churn labels. The spans are materialized, so the result is cheap to reuse.

    Accounts too recent to have a final outcome are labelled 0; use `where(IS_SETTLED)` to exclude them.
    """
    return add_churn_labels(
        materialize(compute_account_spans(cleaned, first_value_cols, totals)),
        inactivity_months,
        quick_churn_months,
    )


def preview_labels(lifetimes: DataFrame, num_accounts: int = 5) -> DataFrame:
    """Return the duration and churn flags of the lowest account IDs, for a manual spot check."""
    labels = lifetimes.select("account_id", "duration", "event", "quick_churn")
    return labels.orderBy("account_id").limit(num_accounts)


def compute_cohort_churn_rates(
    lifetimes: DataFrame, by: Sequence[str] = ("partner_id",)
) -> DataFrame:
    """Compute quick-churn rates per group and first month. A cohort is `mature` once its rate is fully observed."""
    return aggregate(
        with_known(lifetimes, by),
        [*by, "first_month"],
        "count(*) AS accounts",
        "sum(event) AS churned",
        "sum(quick_churn) AS quick_churners",
        "avg(quick_churn) AS quick_churn_rate",
        f"count_if(NOT {IS_SETTLED}) AS unsettled",
        f"max({IS_MATURE}) AS mature",
    )
