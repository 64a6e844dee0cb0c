"""Data quality reports that show source data owners what the cleaning rules drop or repair."""

from pyspark.sql import DataFrame

from lapsewise.frames import aggregate, lookup_side, nans_to_nulls
from lapsewise.functions.numbers import finite_or_null
from lapsewise.operators import cleaning
from lapsewise.operators.cleaning import FIRST_DATE, HAS_KEY
from lapsewise.operators.ranks import with_row_numbers
from lapsewise.schemas import ACCOUNT_MONTH_KEY

FUNNEL_STAGES = (
    "raw",
    "keyed",
    "distinct",
    "unconflicted",
    "active",
    "registered",
    "cleaned",
)

DATE_VIOLATIONS = {
    "no_registration": "reg_date IS NULL",
    "active_before_registration": f"NOT {cleaning.REGISTERED_IN_TIME}",
    "first_date_before_registration": f"{FIRST_DATE} < reg_date",
    "history_missing": f"{FIRST_DATE} < first_activity_month",
    "active_before_first_date": f"trunc({FIRST_DATE}, 'month') > activity_month",
}


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Count the rows and accounts remaining after each cleaning rule, in a single scan of the export."""
    stages = list(enumerate(FUNNEL_STAGES))
    count_columns = {
        "raw": "raw_rows",
        "keyed": "raw_rows",
        "distinct": "distinct_rows",
    }
    per_account = aggregate(
        _last_stage_reached(raw),
        ["account_id"],
        *(
            f"sum(IF(reached >= {i}, {count_columns.get(stage, 1)}, 0)) AS rows_{i}"
            for i, stage in stages
        ),
    )
    totals = per_account.selectExpr(
        *(f"coalesce(sum(rows_{i}), 0) AS total_{i}" for i, _ in stages),
        *(
            f"count_if(account_id IS NOT NULL AND rows_{i} > 0) AS accounts_{i}"
            for i, _ in stages
        ),
    )
    stack_args = ", ".join(
        f"{i}, '{stage}', total_{i}, accounts_{i}, total_{max(i - 1, 0)} - total_{i}"
        for i, stage in stages
    )
    columns = "stage_no, stage, n_rows, accounts, rows_removed"
    return totals.selectExpr(f"stack({len(stages)}, {stack_args}) AS ({columns})")


def _last_stage_reached(raw: DataFrame) -> DataFrame:
    """Return one row per account-month, including null keys, with the last funnel stage it passes."""
    rule_columns = ("reg_date", "ftd_date", "qp_date", "total_deposit", "total_handle")
    deduplicated = aggregate(nans_to_nulls(raw), raw.columns, "count(*) AS _copies")
    account_months = aggregate(
        deduplicated,
        ACCOUNT_MONTH_KEY,
        "sum(_copies) AS raw_rows",
        "count(*) AS distinct_rows",
        *(f"min({name}) AS {name}" for name in rule_columns),
    )
    rules = {
        "keyed": HAS_KEY,
        "unconflicted": f"NOT max({HAS_KEY} AND distinct_rows > 1) {cleaning.WHOLE_ACCOUNT}",
        "active": cleaning.MOVED_MONEY,
        "registered": cleaning.REGISTERED_IN_TIME,
        "cleaned": cleaning.HAS_TENURE,
    }
    when_clauses = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN {FUNNEL_STAGES.index(stage) - 1}"
        for stage, rule in rules.items()
    )
    enriched = cleaning.with_tenure(
        cleaning.impute_first_dates(cleaning.with_account_history(account_months))
    )
    return enriched.selectExpr(
        "*", f"CASE {when_clauses} ELSE {len(FUNNEL_STAGES) - 1} END AS reached"
    )


def conflicting_month_rows(raw: DataFrame) -> DataFrame:
    """Return all but the first distinct row of each account-month, numbered in order of the non-key columns."""
    keyed = cleaning.keyed_rows(raw)
    conflict_keys = lookup_side(
        cleaning.account_months(keyed).filter("conflicted").select(*ACCOUNT_MONTH_KEY)
    )
    conflicting_rows = keyed.join(
        conflict_keys, list(ACCOUNT_MONTH_KEY), "left_semi"
    ).distinct()
    sort_columns = [name for name in keyed.columns if name not in ACCOUNT_MONTH_KEY]
    return (
        with_row_numbers(conflicting_rows, ACCOUNT_MONTH_KEY, sort_columns)
        .filter("row_no > 1")
        .drop("group_rows")
    )


def merge_brand_conflicts(raw: DataFrame) -> DataFrame:
    """Sum the distinct rows of each account-month, retaining the conflicting accounts that cleaning drops."""
    return aggregate(
        cleaning.keyed_rows(raw).distinct(),
        ACCOUNT_MONTH_KEY,
        "count(*) AS n_rows",
        "sort_array(collect_set(brand_id)) AS brands",
        f"coalesce(sum({finite_or_null('total_deposit')}), 0D) AS total_deposit",
        f"coalesce(sum({finite_or_null('total_handle')}), 0D) AS total_handle",
        f"sum({finite_or_null('total_ngr')}) AS total_ngr",
    )


def account_month_sequence(active: DataFrame) -> DataFrame:
    """Return active months with the account's first dates, running count and activity gap, sorted by key."""
    sequence = cleaning.with_activity_gap(cleaning.with_account_history(active))
    return sequence.select(
        *ACCOUNT_MONTH_KEY,
        *cleaning.HISTORY_COLUMNS,
        "activity_frequency",
        "months_active_since_last_activity",
    ).orderBy(*ACCOUNT_MONTH_KEY)


def imputed_first_dates(active: DataFrame) -> DataFrame:
    """Return registered rows that are missing a first-deposit or first-bet date, with those dates imputed."""
    incomplete = (
        cleaning.with_account_history(active)
        .filter(cleaning.REGISTERED_IN_TIME)
        .selectExpr(
            "*", "ftd_date IS NULL AS ftd_missing", "qp_date IS NULL AS qp_missing"
        )
        .filter("ftd_missing OR qp_missing")
    )
    imputed = cleaning.impute_first_dates(incomplete)
    return imputed.select(
        *ACCOUNT_MONTH_KEY, "ftd_missing", "qp_missing", "ftd_date", "qp_date"
    )


def date_consistency(active: DataFrame) -> DataFrame:
    """Return accounts with any row matching one of the `DATE_VIOLATIONS`, with a flag per violation."""
    flags = [
        f"count_if({condition}) > 0 AS {name}"
        for name, condition in DATE_VIOLATIONS.items()
    ]
    history = cleaning.with_account_history(active)
    accounts = aggregate(
        history, ["account_id"], "min(activity_month) AS first_month", *flags
    )
    return accounts.filter(" OR ".join(DATE_VIOLATIONS))
