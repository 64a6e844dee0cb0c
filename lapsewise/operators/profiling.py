"""Exact descriptive statistics of the activity table."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lapsewise.frames import (
    aggregate,
    fill_steps,
    floating_columns,
    nans_to_nulls,
    stacked,
)
from lapsewise.functions.numbers import is_finite, is_infinite
from lapsewise.functions.sql import literal, quoted
from lapsewise.operators import cleaning
from lapsewise.operators.ranks import quantile, with_running_totals
from lapsewise.schemas import AMOUNT_COLUMNS
from lapsewise.workspace import materialize

ROW_HISTOGRAM_BINS = dict.fromkeys(
    (
        "total_deposit_log",
        "total_handle_log",
        "total_ngr_log",
        "months_active",
        "activity_frequency",
        "average_time_to_activity",
    ),
    50,
)
ACCOUNT_HISTOGRAM_BINS = {"active_months": 30}

# Monetary sums within this tolerance are treated as 0, so results do not depend on summation order.
MONEY_TOLERANCE = 1e-9


def compute_overview(raw: DataFrame) -> DataFrame:
    """Summarize the export in one row: row counts before and after deduplication, account count and month range."""
    deduplicated = aggregate(nans_to_nulls(raw), raw.columns, "count(*) AS _copies")
    return deduplicated.selectExpr(
        "coalesce(sum(_copies), 0) AS n_rows",
        "coalesce(sum(IF(account_id IS NULL, 0, _copies)), 0) AS rows_with_account",
        "count(account_id) AS distinct_rows_with_account",
        "count(DISTINCT account_id) AS accounts",
        "min(activity_month) AS first_month",
        "max(activity_month) AS last_month",
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the missing (null or NaN) and infinite values in each column."""
    float_cols = floating_columns(df)

    def counts_expr(name: str) -> str:
        infinite_count = (
            f"count_if({is_infinite(quoted(name))})" if name in float_cols else "0L"
        )
        return f"""struct({literal(name)} AS column_name, count(*) AS n_rows,
            count(*) - count({quoted(name)}) AS n_missing, {infinite_count} AS n_infinite)"""

    return (
        nans_to_nulls(df)
        .selectExpr(f"array({', '.join(map(counts_expr, df.columns))}) AS counts")
        .selectExpr("inline(counts)")
        .selectExpr("*", "try_divide(n_missing, n_rows) AS missing_share")
    )


def describe_columns(
    df: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS, weight: str | None = None
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values.

    `weight` optionally names a column of frequency weights.
    """
    values = stacked(df, columns, keep=[weight] if weight else []).filter(
        is_finite("value")
    )
    counts = aggregate(values, ["column_name", "value"], f"sum({weight or 1}) AS n")
    weighted_values = counts.selectExpr("*", "n * value AS amount")
    mean = "amount_total / n_total"
    sum_of_squares = f"IF(min(value) = max(value), 0D, sum(n * pow(value - {mean}, 2)))"
    summary = aggregate(
        with_running_totals(weighted_values, ["column_name"], "value", ["n", "amount"]),
        ["column_name"],
        "sum(n) AS n",
        f"max({mean}) AS mean",
        f"sqrt(try_divide({sum_of_squares}, sum(n) - 1)) AS stddev",
        "min(value) AS minimum",
        f"{quantile(0.25)} AS p25",
        f"{quantile(0.5)} AS p50",
        f"{quantile(0.75)} AS p75",
        "max(value) AS maximum",
    )
    return fill_steps(summary, [], "column_name", literal(columns), zero=["n"])


def summarize_tenure(uncapped: DataFrame) -> DataFrame:
    """Return one row of `months_active` statistics, including the overall months of tenure per active month."""
    tenure_counts = materialize(
        aggregate(
            uncapped,
            ["months_active"],
            "count(*) AS n_rows",
            "sum(activity_frequency) AS frequency",
        )
    )
    overall = tenure_counts.selectExpr(
        """struct(coalesce(sum(IF(months_active < 0, n_rows, 0)), 0) AS negative_rows,
            sum(months_active * n_rows) / sum(frequency) AS overall_time_to_activity)"""
    )
    summary = describe_columns(tenure_counts, ["months_active"], weight="n_rows").drop(
        "column_name"
    )
    return summary.withColumn("overall", overall.scalar()).select(
        *summary.columns, "overall.*"
    )


def compute_correlations(
    df: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, using pairwise-complete rows."""
    indices = range(len(columns))

    def pair_stats_expr(i: int, j: int) -> str:
        pair = f"{quoted(columns[i])}, {quoted(columns[j])}"
        denominator = f"sqrt(regr_sxx({pair})) * sqrt(regr_syy({pair}))"
        coefficient = f"try_divide({denominator if i == j else f'regr_sxy({pair})'}, {denominator})"
        # Rounding error from merging partitions can give a constant column nonzero variance, so compare min and max.
        a, b = quoted(columns[i]), quoted(columns[j])
        paired_values = (f"IF({b} IS NULL, NULL, {a})", f"IF({a} IS NULL, NULL, {b})")
        has_variance = " AND ".join(
            f"min({value}) < max({value})" for value in paired_values
        )
        return f"struct(regr_count({pair}) AS n, IF({has_variance}, {coefficient}, NULL) AS correlation) AS pair_{i}_{j}"

    stack_args = [
        f"{literal(columns[i])}, {literal(columns[j])}, pair_{min(i, j)}_{max(i, j)}"
        for i, j in product(indices, indices)
    ]
    return (
        nans_to_nulls(df)
        .selectExpr(
            *(
                pair_stats_expr(i, j)
                for i, j in combinations_with_replacement(indices, 2)
            )
        )
        .selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_a, column_b, pair)"
        )
        .selectExpr("column_a", "column_b", "pair.*")
    )


def count_active_months_per_account(activity: DataFrame) -> DataFrame:
    """Count each account's active months. Expects one row per account and month."""
    return aggregate(activity, ["account_id"], "CAST(count(*) AS INT) AS active_months")


def compute_active_months_distribution(activity: DataFrame) -> DataFrame:
    """Return the count and share of accounts for each number of active months."""
    counts = aggregate(
        count_active_months_per_account(activity),
        ["active_months"],
        "count(*) AS accounts",
    )
    # The collected list stays small: it has one entry per distinct month count, bounded by the date range.
    return (
        counts.selectExpr(
            "collect_list((active_months, accounts)) AS counts",
            "sum(accounts) AS total",
        )
        .selectExpr("inline(sort_array(counts))", "total")
        .selectExpr("active_months", "accounts", "accounts / total AS share")
    )


def wagered_without_deposit(uncapped: DataFrame) -> DataFrame:
    """Return the accounts that placed bets but whose deposits sum to zero, e.g. those using promotional credit."""
    totals = aggregate(
        uncapped,
        ["account_id"],
        "coalesce(sum(total_deposit), 0D) AS total_deposit",
        "sum(total_handle) AS total_handle",
        "CAST(count(*) AS INT) AS active_months",
    )
    tolerance = literal(MONEY_TOLERANCE)
    unfunded_accounts = totals.filter(
        f"abs(total_deposit) <= {tolerance} AND total_handle > {tolerance}"
    )
    return unfunded_accounts.drop("total_deposit")


def compute_histograms(values: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute equal-width histograms, including empty bins, from `column_name` and `value` rows.

    Bins span each column's minimum to its maximum, which falls in the last bin. The range of a constant column
    is padded by 0.5 on each side. `values` is scanned twice.
    """
    finite_values = values.filter(is_finite("value"))
    num_bins_expr = f"map_from_arrays({literal(list(bins))}, {literal(list(bins.values()))})[column_name]"
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges = aggregate(
        finite_values,
        ["column_name"],
        f"min(value) - {padding} AS lo",
        f"max(value) + {padding} AS hi",
    ).selectExpr("*", f"{num_bins_expr} AS bins")
    # `ranges` has one row per column, so it is safe to broadcast.
    binned = finite_values.join(broadcast(ranges), "column_name").selectExpr(
        *ranges.columns,
        "CAST(least(1 + floor((value - lo) * bins / (hi - lo)), bins) AS INT) AS bin",
    )
    counts = aggregate(binned, binned.columns, "count(*) AS n")
    return fill_steps(
        counts, ranges.columns, "bin", "sequence(1, bins)", zero=["n"]
    ).selectExpr(
        "column_name",
        "bin",
        "lo + (bin - 1) * (hi - lo) / bins AS lower_edge",
        "lo + bin * (hi - lo) / bins AS upper_edge",
        "n",
    )


def compute_activity_histograms(activity: DataFrame) -> DataFrame:
    """Compute histograms of log amounts and tenure before capping, and of active months per account."""
    projected = activity.select(
        "account_id",
        "activity_month",
        "reg_date",
        "ftd_date",
        "qp_date",
        *AMOUNT_COLUMNS,
    )
    history = materialize(
        cleaning.with_account_history(projected).selectExpr(
            "*", f"count(*) {cleaning.WHOLE_ACCOUNT} AS active_months"
        )
    )
    scaled = cleaning.with_scaled_columns(cleaning.repair_dates(history))
    accounts = history.filter("activity_frequency = 1")
    values = stacked(scaled, list(ROW_HISTOGRAM_BINS)).union(
        stacked(accounts, list(ACCOUNT_HISTOGRAM_BINS))
    )
    return compute_histograms(values, {**ROW_HISTOGRAM_BINS, **ACCOUNT_HISTOGRAM_BINS})
