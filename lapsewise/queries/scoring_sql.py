"""DuckDB SQL equivalents of the `scoring` queries that do not need a fitted model."""

from lapsewise.queries.inputs_sql import (
    CLEANING_CTES,
    NUMERIC_FEATURE_EXPRS,
    HAS_VALID_SCORE,
    NAN_TO_NULL_PROJECTION,
)
from lapsewise.queries.modelling_sql import MODEL_INPUTS_CTES

VALIDATE_SCORING_INPUT = f"""
SELECT * EXCLUDE (copies), CASE
    WHEN account_id IS NULL OR coalesce(partner_id, '') = '' THEN 'missing_key'
    WHEN count(*) OVER (PARTITION BY account_id, batch_date) > 1 THEN 'conflict'
    WHEN total_deposit < 0 OR total_handle < 0 OR isinf(total_deposit) OR isinf(total_handle) OR isinf(total_ngr)
        THEN 'bad_amount'
    ELSE 'ok' END AS status, copies
FROM (SELECT *, count(*) AS copies FROM (SELECT {NAN_TO_NULL_PROJECTION} FROM new_players) GROUP BY ALL)"""

ENCODE_SCORING_FEATURES = f"""
WITH {CLEANING_CTES}, {MODEL_INPUTS_CTES},
capped AS (
    SELECT * REPLACE (
        least(coalesce(total_deposit, 0), deposit_cap) AS total_deposit,
        least(coalesce(total_handle, 0), handle_cap) AS total_handle)
    FROM ({VALIDATE_SCORING_INPUT}), caps WHERE status = 'ok')
SELECT account_id, batch_date, feature_index, CASE source_column
    WHEN 'total_deposit_log' THEN total_deposit_log WHEN 'total_handle_log' THEN total_handle_log
    WHEN 'abs_ngr_log' THEN abs_ngr_log WHEN 'has_deposit' THEN has_deposit WHEN 'has_handle' THEN has_handle
    ELSE 1 END AS value
FROM (SELECT *, {NUMERIC_FEATURE_EXPRS} FROM capped), model_inputs
WHERE category IS NOT DISTINCT FROM CASE source_column
    WHEN 'brand_id' THEN brand_id WHEN 'ben_login_id' THEN ben_login_id
    WHEN 'player_reg_product' THEN player_reg_product END"""

PUBLISH_SCORE_PARTITIONS = f"""
SELECT score_ts::DATE AS score_date, partner_id, account_id, score_ts, score AS churn_prob
FROM predictions WHERE {HAS_VALID_SCORE} AND partner_id != ''
QUALIFY row_number() OVER (PARTITION BY score_date, partner_id, account_id ORDER BY score_ts DESC, score DESC) = 1
"""

TOP_RISK_ACCOUNTS = f"""
SELECT score_date, partner_id, account_id, churn_prob,
    row_number() OVER (PARTITION BY score_date, partner_id ORDER BY churn_prob DESC, account_id) AS risk_rank,
    count(*) OVER (PARTITION BY score_date, partner_id) AS n_scored
FROM ({PUBLISH_SCORE_PARTITIONS}) QUALIFY risk_rank <= (n_scored + 9) // 10"""

DAILY_SCORE_STORE_CYCLE = f"""
SELECT *, if(score_date < '2023-01-01', 'archive', 'live') AS tier,
    CASE WHEN score_date < '2022-12-01' THEN DATE '2024-06-01' WHEN tier = 'archive' THEN DATE '2024-07-01' END
        AS archived_on
FROM ({PUBLISH_SCORE_PARTITIONS})"""
