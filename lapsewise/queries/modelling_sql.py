"""DuckDB SQL equivalents of the `modelling` queries that need no model fitting or random split."""

from lapsewise.queries.inputs_sql import CLEANING_CTES

FIRST_MONTH_FEATURES = f"WITH {CLEANING_CTES} FROM features"

TRAJECTORY_FEATURES = f"""
WITH {CLEANING_CTES},
calendar AS (
    SELECT account_id, first_month,
        unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS activity_month
    FROM spans),
played AS (
    SELECT *, coalesce(datediff('month', lag(activity_month) OVER w, activity_month) - 1, 0) AS silence
    FROM cleaned WINDOW w AS (PARTITION BY account_id ORDER BY activity_month))
SELECT account_id, first_month,
    list(coalesce(total_deposit, 0) ORDER BY activity_month) AS deposits,
    list(coalesce(total_handle, 0) ORDER BY activity_month) AS handles,
    list(coalesce(total_ngr, 0) ORDER BY activity_month) AS ngrs,
    count(silence)::INT AS active_months, count(*) FILTER (total_ngr > 0)::INT AS profitable_months,
    max(silence)::INT AS longest_silence,
    if(list_sum(handles) > 0, list_sum(handles[1:3]) / list_sum(handles), NULL) AS early_handle_share
FROM calendar LEFT JOIN played USING (account_id, activity_month) GROUP BY account_id, first_month"""

MODEL_INPUTS_CTES = """
blocks(block, source_column, category, accounts) AS (
    SELECT 1, 'brand_id', brand_id, count(*) FROM features GROUP BY brand_id
    UNION ALL SELECT 2, 'ben_login_id', ben_login_id, count(*) FROM features GROUP BY ben_login_id
    UNION ALL SELECT 3, 'player_reg_product', player_reg_product, count(*) FROM features
    GROUP BY player_reg_product
    UNION ALL SELECT unnest([4, 5, 6, 7, 8]),
        unnest(['total_deposit_log', 'total_handle_log', 'abs_ngr_log', 'has_deposit', 'has_handle']), NULL, NULL),
model_inputs AS (
    SELECT row_number() OVER (ORDER BY block, category NULLS LAST)::INT - 1 AS feature_index, * EXCLUDE (block)
    FROM blocks)"""

ENCODED_FEATURE_LIST = f"WITH {CLEANING_CTES}, {MODEL_INPUTS_CTES} FROM model_inputs"

VALIDATED_CONFIGS_CTES = """
settings AS (SELECT DISTINCT * FROM segment_config),
checked_configs AS (
    SELECT *, CASE
        WHEN len(list_filter([partner_id, state, train_query, target_col, ref_bucket],
            lambda field: replace(field, ' ', '') != '')) < 5 THEN 'missing_field'
        WHEN (SELECT count(*) FROM settings o WHERE o.partner_id = s.partner_id AND o.state = s.state) > 1
            THEN 'conflict'
        WHEN target_col != 'quick_churn' THEN 'unknown_target'
        ELSE 'ok' END AS status
    FROM settings s)"""

VALIDATE_SEGMENT_CONFIGS = f"""
WITH {VALIDATED_CONFIGS_CTES},
listed AS (
    FROM checked_configs
    UNION ALL BY NAME
    SELECT DISTINCT partner_id, state, 'unconfigured' AS status
    FROM player_activity ANTI JOIN segment_config USING (partner_id, state)
    WHERE partner_id IS NOT NULL AND state IS NOT NULL)
SELECT *, (SELECT count(*) FROM player_activity a WHERE a.partner_id = l.partner_id AND a.state = l.state)
    AS activity_rows
FROM listed l"""
