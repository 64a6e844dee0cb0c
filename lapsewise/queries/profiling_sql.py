"""DuckDB SQL equivalents of the `profiling` queries that return exact results."""

from lapsewise.queries.inputs_sql import CLEANING_CTES, NAN_TO_NULL_PROJECTION
from lapsewise.schemas import ACTIVITY_SCHEMA, AMOUNT_COLUMNS

ACTIVITY_OVERVIEW = f"""
SELECT count(*) AS n_rows, count(account_id) AS rows_with_account,
    (SELECT count(account_id) FROM (SELECT DISTINCT {NAN_TO_NULL_PROJECTION} FROM player_activity))
        AS distinct_rows_with_account,
    count(DISTINCT account_id) AS accounts, min(activity_month) AS first_month, max(activity_month) AS last_month
FROM player_activity"""

MISSING_VALUE_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER ({name} IS NULL) AS n_missing,
    count(*) FILTER ({f"isinf({name})" if name in AMOUNT_COLUMNS else "false"}) AS n_infinite,
    n_missing / nullif(n_rows, 0) AS missing_share
FROM (SELECT {NAN_TO_NULL_PROJECTION} FROM player_activity)"""
    for name in ACTIVITY_SCHEMA.names
)


def _summary_stats_sql(expr: str) -> str:
    return f"""count({expr}) AS n, avg({expr}) AS mean, stddev_samp({expr}) AS stddev, min({expr}) AS minimum,
    quantile_cont({expr}, 0.25) AS p25, quantile_cont({expr}, 0.5) AS p50, quantile_cont({expr}, 0.75) AS p75,
    max({expr}) AS maximum"""


DESCRIBE_AMOUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {_summary_stats_sql(name)} FROM player_activity WHERE isfinite({name})"
    for name in AMOUNT_COLUMNS
)

ACTIVE_MONTHS_DISTRIBUTION = f"""
WITH {CLEANING_CTES},
counted AS (SELECT count(DISTINCT activity_month)::INT AS active_months FROM active GROUP BY account_id)
SELECT active_months, count(*) AS accounts, count(*) / (SELECT count(*) FROM counted) AS share
FROM counted GROUP BY active_months"""

TENURE_SUMMARY = f"""
WITH {CLEANING_CTES}
SELECT {_summary_stats_sql("months_active::DOUBLE")}, count(*) FILTER (months_active < 0) AS negative_rows,
    sum(months_active) / sum(activity_frequency) AS overall_time_to_activity
FROM uncapped"""

AMOUNT_CORRELATIONS = f"WITH {CLEANING_CTES}" + " UNION ALL ".join(f"""
SELECT '{column_a}' AS column_a, '{column_b}' AS column_b, count({column_a} + {column_b}) AS n,
    nullif(corr({column_a}, {column_b}), 'nan'::DOUBLE) AS correlation
FROM uncapped""" for column_a in AMOUNT_COLUMNS for column_b in AMOUNT_COLUMNS)

WAGERED_WITHOUT_DEPOSIT = f"""
WITH {CLEANING_CTES}
SELECT account_id, sum(u.total_handle) AS total_handle, count(*)::INT AS active_months
FROM uncapped u GROUP BY account_id
HAVING abs(sum(coalesce(u.total_deposit, 0))) <= 1e-9 AND sum(u.total_handle) > 1e-9"""

ACTIVITY_HISTOGRAMS = f"""
WITH {CLEANING_CTES},
observed AS (
    SELECT column_name, x::DOUBLE AS x, 50 AS bins FROM (
        UNPIVOT uncapped ON total_deposit_log, total_handle_log, total_ngr_log, months_active,
            activity_frequency, average_time_to_activity INTO NAME column_name VALUE x)
    UNION ALL SELECT 'active_months', count(*), 30 FROM active GROUP BY account_id),
ranges AS (
    SELECT column_name, bins, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM observed GROUP BY ALL),
counts AS (
    SELECT column_name, least(1 + floor((x - lo) * bins / (hi - lo)), bins)::INT AS bin, count(*) AS n
    FROM observed JOIN ranges USING (column_name, bins) GROUP BY ALL)
SELECT column_name, bin::INT AS bin, lo + (bin - 1) * (hi - lo) / bins AS lower_edge,
    lo + bin * (hi - lo) / bins AS upper_edge, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(1, bins + 1)) AS bin FROM ranges) LEFT JOIN counts USING (column_name, bin)"""
