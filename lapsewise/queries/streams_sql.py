"""Batch DuckDB SQL equivalents of the `streams` queries that do not need a fitted model."""

from lapsewise.queries.inputs_sql import (
    DEPOSIT_SAMPLES,
    IS_EVALUABLE,
    HAS_VALID_SCORE,
    NAN_TO_NULL_PROJECTION,
    divergence_sql,
)
from lapsewise.queries.maintenance_sql import LATEST_FEED_RECORDS

STREAM_ACTIVITY_UPSERT = f"""
SELECT {NAN_TO_NULL_PROJECTION} FROM {LATEST_FEED_RECORDS} JOIN (
    SELECT account_id, activity_month, count(DISTINCT record_id) AS versions FROM activity_feed GROUP BY ALL
) USING (account_id, activity_month)"""

_ACTIVE_MONTHS_CTE = f"""
played AS (
    SELECT DISTINCT account_id, activity_month FROM (SELECT {NAN_TO_NULL_PROJECTION} FROM player_activity)
    WHERE account_id IS NOT NULL AND activity_month IS NOT NULL AND (total_deposit != 0 OR total_handle != 0))"""

_MONTHS_INACTIVE_EXPR = (
    "datediff('month', max(activity_month), (SELECT max(activity_month) FROM played))"
)

STREAM_ACCOUNT_SILENCE = f"""
WITH {_ACTIVE_MONTHS_CTE}
SELECT account_id, min(activity_month) AS first_month, max(activity_month) AS last_month,
    count(*)::INT AS active_months, {_MONTHS_INACTIVE_EXPR}::INT AS months_silent, ({_MONTHS_INACTIVE_EXPR} >= 3)::INT AS churned
FROM played GROUP BY account_id"""

STREAM_ACTIVITY_SPELLS = f"""
WITH {_ACTIVE_MONTHS_CTE},
gaps AS (
    SELECT *, datediff('month', lag(activity_month) OVER w, activity_month) - 1 AS silent
    FROM played WINDOW w AS (PARTITION BY account_id ORDER BY activity_month)),
spells AS (
    SELECT *, count(*) FILTER (silent >= 3) OVER (PARTITION BY account_id ORDER BY activity_month) AS spell
    FROM gaps)
SELECT account_id, min(activity_month) AS spell_start, max(activity_month) AS spell_end,
    count(*)::INT AS active_months, spell > 0 AS is_return, {_MONTHS_INACTIVE_EXPR} >= 3 AS closed
FROM spells GROUP BY account_id, spell"""

STREAM_LATEST_SCORES = f"""
SELECT account_id, partner_id, state, score_ts, score, (score >= 0.5)::INT AS predicted
FROM predictions WHERE {HAS_VALID_SCORE}
QUALIFY row_number() OVER (
    PARTITION BY account_id ORDER BY score_ts DESC, score DESC, partner_id DESC NULLS LAST, state DESC NULLS LAST
) = 1"""

STREAM_ROLLING_HEALTH = f"""
SELECT midnight::DATE AS snapshot, partner_id, count(*) AS n_records, avg(score) AS mean_score,
    avg(label) AS mean_label, avg((score - label) ** 2) AS brier, avg(((score >= 0.5)::INT = label)::INT) AS accuracy
FROM (SELECT *, date_trunc('day', score_ts) + to_days(ahead::INT) AS midnight FROM predictions, range(62) t(ahead))
WHERE isodow(midnight) = 1 AND score_ts BETWEEN midnight - INTERVAL 60 DAY AND midnight
    AND {IS_EVALUABLE} AND partner_id IS NOT NULL
GROUP BY ALL"""

STREAM_WEEKLY_DRIFT = f"""
WITH samples AS (
    SELECT date_trunc('week', score_ts)::DATE AS week_start, partner_id, {DEPOSIT_SAMPLES}
    FROM predictions WHERE partner_id IS NOT NULL AND isfinite(feature_total_deposit_log) GROUP BY 1, 2)
SELECT week_start, partner_id, n_current, kl, (kl > 0.2) IS TRUE AS drifted
FROM {divergence_sql("samples", edges_from="ref")}"""
