"""DuckDB SQL equivalents of the `maintenance` queries."""

from lapsewise.queries.inputs_sql import (
    ACTIVITY_COLUMNS,
    CLEANING_CTES,
    NAN_TO_NULL_PROJECTION,
    build_cleaning_ctes,
)

LATEST_FEED_RECORDS = """(
FROM activity_feed WHERE account_id IS NOT NULL AND activity_month IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, activity_month ORDER BY sent_at DESC, record_id DESC) = 1)"""

UPSERT_ACTIVITY_FEED = f"""
WITH winners AS (SELECT {ACTIVITY_COLUMNS} FROM {LATEST_FEED_RECORDS})
SELECT {NAN_TO_NULL_PROJECTION} FROM (
    SELECT *, 'kept' AS origin FROM player_activity ANTI JOIN winners USING (account_id, activity_month)
    UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN player_activity USING (account_id, activity_month)
    UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN player_activity USING (account_id, activity_month))"""

REFRESH_LIFETIMES = f"""
WITH earlier AS (WITH {CLEANING_CTES} FROM lifetimes),
later AS (WITH {build_cleaning_ctes(f"({UPSERT_ACTIVITY_FEED})")} FROM lifetimes)
SELECT account_id, CASE
        WHEN earlier.event IS NULL THEN 'added' WHEN later.event IS NULL THEN 'removed'
        WHEN earlier.event = 0 AND later.event = 1 THEN 'churned'
        WHEN earlier.event = 1 AND later.event = 0 THEN 'returned' ELSE 'same' END AS transition,
    later.last_month, later.duration, later.event, later.quick_churn, earlier.quick_churn AS previous_quick_churn
FROM earlier FULL JOIN later USING (account_id)"""

BACKFILLED_PREDICTIONS = f"""(
WITH {CLEANING_CTES}, settled AS (SELECT account_id, quick_churn FROM lifetimes WHERE event = 1 OR duration > 3)
SELECT p.* REPLACE (coalesce(p.label, quick_churn) AS label, if(isnan(p.score), NULL, p.score) AS score),
    p.label IS NULL AND quick_churn IS NOT NULL AS backfilled
FROM predictions p LEFT JOIN settled USING (account_id))"""

BACKFILL_LABELS = f"""
SELECT account_id, partner_id, state, score_ts, score, label, backfilled FROM {BACKFILLED_PREDICTIONS}"""

ARCHIVE_OLD_SCORES = """
SELECT score_ts::DATE AS score_date, if(score_ts < DATE '2023-01-01', 'archive', 'live') AS tier,
    count(*) AS n_rows, count(DISTINCT account_id) AS accounts, count(label) AS labelled
FROM predictions GROUP BY ALL"""
