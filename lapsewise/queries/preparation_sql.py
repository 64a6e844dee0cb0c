"""DuckDB SQL equivalents of the `preparation` queries."""

from lapsewise.queries.inputs_sql import ACTIVITY_COLUMNS, CLEANING_CTES

CLEAN_ACTIVITY = f"WITH {CLEANING_CTES} FROM cleaned"

CLEANING_FUNNEL = f"""
WITH {CLEANING_CTES},
stages(stage_no, stage, n_rows, accounts) AS (
    SELECT 0, 'raw', count(*), count(DISTINCT account_id) FROM player_activity
    UNION ALL SELECT 1, 'keyed', count(*), count(DISTINCT account_id) FROM keyed
    UNION ALL SELECT 2, 'distinct', count(*), count(DISTINCT account_id) FROM distinct_rows
    UNION ALL SELECT 3, 'unconflicted', count(*), count(DISTINCT account_id) FROM unconflicted
    UNION ALL SELECT 4, 'active', count(*), count(DISTINCT account_id) FROM active
    UNION ALL SELECT 5, 'registered', count(*), count(DISTINCT account_id) FROM registered
    UNION ALL SELECT 6, 'cleaned', count(*), count(DISTINCT account_id) FROM cleaned)
SELECT *, coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS rows_removed FROM stages"""

CONFLICTING_MONTH_ROWS = f"""
WITH {CLEANING_CTES}
SELECT *, row_number() OVER (
    PARTITION BY account_id, activity_month ORDER BY {ACTIVITY_COLUMNS.replace(",", " NULLS FIRST,")} NULLS FIRST
) AS row_no
FROM distinct_rows QUALIFY row_no > 1"""

MERGE_BRAND_CONFLICTS = f"""
WITH {CLEANING_CTES}
SELECT account_id, activity_month, count(*) AS n_rows, list_sort(list_distinct(list(brand_id))) AS brands,
    coalesce(sum(total_deposit) FILTER (isfinite(total_deposit)), 0) AS total_deposit,
    coalesce(sum(total_handle) FILTER (isfinite(total_handle)), 0) AS total_handle,
    sum(total_ngr) FILTER (isfinite(total_ngr)) AS total_ngr
FROM distinct_rows GROUP BY ALL"""

ACCOUNT_MONTH_SEQUENCE = f"""
WITH {CLEANING_CTES}
SELECT account_id, activity_month, first_activity_month, date_first_deposit, date_first_wager, activity_frequency,
    coalesce(datediff('month', lag(activity_month) OVER w, activity_month), 0)::INT
        AS months_active_since_last_activity
FROM active WINDOW w AS (PARTITION BY account_id ORDER BY activity_month) ORDER BY account_id, activity_month"""

IMPUTED_FIRST_DATES = f"""
WITH {CLEANING_CTES}
SELECT account_id, activity_month, r.ftd_date IS NULL AS ftd_missing, r.qp_date IS NULL AS qp_missing,
    coalesce(r.ftd_date, date_first_deposit) AS ftd_date, coalesce(r.qp_date, date_first_wager) AS qp_date
FROM registered r WHERE r.ftd_date IS NULL OR r.qp_date IS NULL"""

DATE_CONSISTENCY_AUDIT = f"""
WITH {CLEANING_CTES},
flags AS (
    SELECT account_id, first_activity_month AS first_month,
        bool_or(reg_date IS NULL) AS no_registration,
        bool_or(datediff('month', first_activity_month, reg_date) > 0) IS TRUE AS active_before_registration,
        bool_or(least(ftd_date, qp_date) < reg_date) IS TRUE AS first_date_before_registration,
        bool_or(least(ftd_date, qp_date) < first_activity_month) IS TRUE AS history_missing,
        bool_or(datediff('month', activity_month, least(ftd_date, qp_date)) > 0) IS TRUE
            AS active_before_first_date
    FROM active GROUP BY ALL)
FROM flags
WHERE no_registration OR active_before_registration OR first_date_before_registration OR history_missing
    OR active_before_first_date"""


def _cap_summary_sql(column: str, cap_column: str) -> str:
    return f"""
SELECT '{column}' AS column_name, count({column}) AS n, max({cap_column}) AS cap,
    count(*) FILTER ({column} > {cap_column}) AS n_capped, max({column}) AS max_before,
    quantile_cont(if({column} > {cap_column}, {cap_column}, {column}), 0.99) AS p99_after
FROM uncapped, caps"""


AMOUNT_CAPS = f"""
WITH {CLEANING_CTES}
{_cap_summary_sql("total_deposit", "deposit_cap")} UNION ALL {_cap_summary_sql("total_handle", "handle_cap")}"""

WINSORIZE_BY_PARTNER = f"""
WITH {CLEANING_CTES},
partner_caps AS (
    SELECT partner_id,
        list_sort(list(total_deposit))[count(total_deposit) - count(total_deposit) // 100] AS deposit_cap,
        list_sort(list(total_handle))[count(total_handle) - count(total_handle) // 100] AS handle_cap
    FROM uncapped GROUP BY ALL)
SELECT account_id, activity_month, partner_id,
    if(u.total_deposit > deposit_cap, deposit_cap, u.total_deposit) AS total_deposit,
    if(u.total_handle > handle_cap, handle_cap, u.total_handle) AS total_handle,
    (u.total_deposit > deposit_cap OR u.total_handle > handle_cap) IS TRUE AS capped
FROM uncapped u JOIN partner_caps USING (partner_id)"""
