"""DuckDB SQL fragments shared by the `*_sql` modules.

These reference implementations favour simplicity, using full-table sorts and pairwise comparisons where
convenient, and share no logic with the Spark code under test.
"""

ACTIVITY_COLUMNS = """account_id, activity_month, brand_id, ben_login_id, player_reg_product, reg_date,
    ftd_date, qp_date, total_deposit, total_handle, total_ngr, partner_id, state"""

NAN_TO_NULL_PROJECTION = """* REPLACE (
    if(isnan(total_deposit), NULL, total_deposit) AS total_deposit,
    if(isnan(total_handle), NULL, total_handle) AS total_handle,
    if(isnan(total_ngr), NULL, total_ngr) AS total_ngr)"""

NUMERIC_FEATURE_EXPRS = """
    CASE WHEN total_deposit > -1 THEN ln(1 + total_deposit) END AS total_deposit_log,
    CASE WHEN total_handle > -1 THEN ln(1 + total_handle) END AS total_handle_log,
    sign(total_ngr) * ln(1 + abs(total_ngr)) AS abs_ngr_log,
    coalesce(total_deposit > 0, false)::INT AS has_deposit,
    coalesce(total_handle > 0, false)::INT AS has_handle"""


def build_cleaning_ctes(source: str) -> str:
    """Build the CTEs that derive `cleaned`, `lifetimes` and `features` from the raw rows in `source`."""
    return f"""
keyed AS (SELECT {NAN_TO_NULL_PROJECTION} FROM {source} WHERE account_id IS NOT NULL AND activity_month IS NOT NULL),
distinct_rows AS (SELECT DISTINCT {ACTIVITY_COLUMNS} FROM keyed),
unconflicted AS (
    FROM distinct_rows WHERE account_id NOT IN (
        SELECT account_id FROM distinct_rows GROUP BY account_id, activity_month HAVING count(*) > 1)),
filled AS (
    SELECT * REPLACE (coalesce(total_deposit, 0) AS total_deposit, coalesce(total_handle, 0) AS total_handle)
    FROM unconflicted),
active AS (
    SELECT *, min(activity_month) OVER account AS first_activity_month,
        min(activity_month) FILTER (total_deposit > 0) OVER account AS date_first_deposit,
        min(activity_month) FILTER (total_handle > 0) OVER account AS date_first_wager,
        row_number() OVER (PARTITION BY account_id ORDER BY activity_month)::INT AS activity_frequency
    FROM filled WHERE NOT (total_deposit = 0 AND total_handle = 0)
    WINDOW account AS (PARTITION BY account_id)),
registered AS (FROM active WHERE datediff('month', reg_date, first_activity_month) >= 0),
dated AS (
    SELECT * EXCLUDE (first_activity_month, date_first_deposit, date_first_wager) REPLACE (
        coalesce(ftd_date, date_first_deposit) AS ftd_date, coalesce(qp_date, date_first_wager) AS qp_date,
        if(isfinite(total_deposit), total_deposit, NULL) AS total_deposit,
        if(isfinite(total_handle), total_handle, NULL) AS total_handle,
        if(isfinite(total_ngr), total_ngr, NULL) AS total_ngr)
    FROM registered),
uncapped AS (
    SELECT *, datediff('month', least(ftd_date, qp_date), activity_month)::INT AS months_active,
        months_active / activity_frequency AS average_time_to_activity,
        CASE WHEN total_deposit > -1 THEN ln(1 + total_deposit) END AS total_deposit_log,
        CASE WHEN total_handle > -1 THEN ln(1 + total_handle) END AS total_handle_log,
        sign(total_ngr) * ln(1 + abs(total_ngr)) AS total_ngr_log
    FROM dated),
caps AS (
    SELECT list_sort(list(total_deposit))[count(total_deposit) - count(total_deposit) // 100] AS deposit_cap,
        list_sort(list(total_handle))[count(total_handle) - count(total_handle) // 100] AS handle_cap
    FROM uncapped),
cleaned AS (
    SELECT uncapped.* REPLACE (
        if(total_deposit > deposit_cap, deposit_cap, total_deposit) AS total_deposit,
        if(total_handle > handle_cap, handle_cap, total_handle) AS total_handle)
    FROM uncapped, caps WHERE months_active >= 0),
first_rows AS (FROM cleaned QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY activity_month) = 1),
spans AS (
    SELECT account_id, min(activity_month) AS first_month, max(activity_month) AS last_month,
        max(months_active) AS duration
    FROM cleaned GROUP BY ALL),
silences AS (SELECT *, datediff('month', last_month, max(last_month) OVER ())::INT AS months_silent FROM spans),
lifetimes AS (
    SELECT account_id, partner_id, state, first_month, last_month, duration, months_silent,
        (months_silent >= 3)::INT AS event, (months_silent >= 3 AND duration <= 3)::INT AS quick_churn
    FROM silences JOIN first_rows USING (account_id)),
features AS (
    SELECT account_id, f.partner_id, f.state, {NUMERIC_FEATURE_EXPRS},
        brand_id, ben_login_id, player_reg_product, quick_churn
    FROM first_rows f JOIN lifetimes USING (account_id))"""


CLEANING_CTES = build_cleaning_ctes("player_activity")

# Parquet statistics exclude NaN, so without isfinite DuckDB would treat the range predicate as always true.
HAS_VALID_SCORE = "isfinite(score) AND score BETWEEN 0 AND 1"
IS_EVALUABLE = f"label IN (0, 1) AND {HAS_VALID_SCORE}"


def labelled_window_sql(
    snapshot: str = "2024-04-15", source: str = "predictions"
) -> str:
    """Build a subquery for the rows with a valid label and score in the 60 days up to `snapshot`."""
    window_end = f"TIMESTAMP '{snapshot}'"
    return f"(FROM {source} WHERE {IS_EVALUABLE} AND score_ts BETWEEN {window_end} - INTERVAL 60 DAY AND {window_end})"


def decile_sql(sorted_values: str, decile: str) -> str:
    """Build an expression for the given decile of a sorted list, using linear interpolation."""
    scaled_index = f"({decile} * (len({sorted_values}) - 1))"
    lower = f"{sorted_values}[1 + {scaled_index} // 10]"
    upper = f"{sorted_values}[1 + ({scaled_index} + 9) // 10]"
    return f"({lower} + {scaled_index} % 10 / 10 * ({upper} - {lower}))"


def score_bins_sql(source: str) -> str:
    """Build a subquery for the equal-frequency score bins of `source`, which has `grp`, `score` and `label` columns."""
    return f"""(
WITH sorted AS (SELECT grp, list_sort(list(score)) AS scores FROM {source} GROUP BY grp),
edges AS (SELECT DISTINCT grp, {decile_sql("scores", "i")} AS edge FROM sorted, range(11) t(i)),
bins AS (
    SELECT grp, row_number() OVER w::INT AS bin, edge AS lower_edge, lead(edge) OVER w AS upper_edge
    FROM edges WINDOW w AS (PARTITION BY grp ORDER BY edge))
SELECT grp, bin, lower_edge, upper_edge, count(*) AS n_records, avg(score) AS mean_score, avg(label) AS mean_label
FROM {source} JOIN bins USING (grp) WHERE score <= upper_edge AND (score > lower_edge OR bin = 1) GROUP BY ALL)"""


def metrics(source: str, group_expr: str) -> str:
    """Build a subquery for the AUC-ROC, AUC-PR, Brier score and ECE of `source`, grouped by `group_expr` as `grp`."""
    return f"""(
WITH grouped AS (SELECT {group_expr} AS grp, score, label FROM {source}),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY grp ORDER BY score)
            + (count(*) OVER (PARTITION BY grp, score) - 1) / 2 AS mid_rank,
        avg(label) OVER (PARTITION BY grp ORDER BY score DESC) AS precision_here
    FROM grouped),
ranking AS (
    SELECT grp, count(*) AS n_records, sum(label)::BIGINT AS positives,
        (sum(mid_rank * label) - positives * (positives + 1) / 2)
            / nullif(positives * (n_records - positives), 0) AS auc_roc,
        avg(precision_here) FILTER (label = 1) AS auc_pr, avg((score - label) ** 2) AS brier
    FROM ranked GROUP BY grp),
calibration AS (
    SELECT grp, sum(n_records * abs(mean_label - mean_score)) / sum(n_records) AS ece
    FROM {score_bins_sql("grouped")} GROUP BY grp)
FROM ranking LEFT JOIN calibration USING (grp))"""


def divergence_sql(samples: str, edges_from: str = "list_concat(cur, ref)") -> str:
    """Build a subquery for the KL divergence and PSI between the full `cur` and `ref` lists in each row of `samples`."""

    def bin_proportions_sql(sample_col: str) -> str:
        bin_count = f"len(list_filter({sample_col}, lambda x: x >= edges[b] AND x < edges[b + 1]))"
        return f"list_transform(range(1, 11), lambda b: ({bin_count} + 1) / (len({sample_col}) + 10))"

    def sum_over_bins_sql(term: str) -> str:
        return f"if(len(cur) > 0 AND len(ref) > 0, list_sum(list_transform(range(1, 11), lambda b: {term})), NULL)"

    inner_edges = ", ".join(decile_sql("pool", str(i)) for i in range(1, 10))
    return f"""(
WITH pooled AS (SELECT *, list_sort({edges_from}) AS pool FROM {samples}),
cut AS (SELECT * EXCLUDE (pool), ['-inf'::DOUBLE, {inner_edges}, 'inf'::DOUBLE] AS edges FROM pooled),
shares AS (SELECT * EXCLUDE (edges), {bin_proportions_sql("cur")} AS c, {bin_proportions_sql("ref")} AS r FROM cut)
SELECT * EXCLUDE (cur, ref, c, r), coalesce(len(cur), 0) AS n_current, coalesce(len(ref), 0) AS n_reference,
    {sum_over_bins_sql("r[b] * ln(r[b] / c[b])")} AS kl, {sum_over_bins_sql("(c[b] - r[b]) * ln(c[b] / r[b])")} AS standard_psi
FROM shares)"""


DEPOSIT_SAMPLES = """
    list(feature_total_deposit_log) FILTER (isfinite(feature_total_deposit_log)) AS cur,
    (SELECT list(value) FROM ref_sample WHERE feature = 'total_deposit_log' AND isfinite(value)) AS ref"""
