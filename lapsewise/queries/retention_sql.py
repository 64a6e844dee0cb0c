"""DuckDB SQL equivalents of the `retention` queries that need no model fitting or random split."""

from lapsewise.queries.inputs_sql import CLEANING_CTES, HAS_VALID_SCORE
from lapsewise.queries.streams_sql import STREAM_LATEST_SCORES


def _kaplan_meier_sql(
    group_expr: str = "0", months: str = "range(61)", source: str = "lifetimes"
) -> str:
    """Build a subquery that computes a Kaplan-Meier curve for each value of `group_expr`, aliased as `grp`."""
    return f"""(
SELECT *, product(1 - coalesce(events / nullif(at_risk, 0), 0)) OVER (PARTITION BY grp ORDER BY month)
    AS survival_prob
FROM (
    SELECT {group_expr} AS grp, m::INT AS month, count(*) FILTER (duration >= m) AS at_risk,
        count(*) FILTER (duration = m AND event = 1) AS events,
        count(*) FILTER (duration = m AND event = 0) AS censored
    FROM {months} t(m) LEFT JOIN {source} ON true GROUP BY ALL))"""


ACCOUNT_LIFETIMES = f"WITH {CLEANING_CTES} FROM lifetimes"

LABEL_PREVIEW = f"""
WITH {CLEANING_CTES} SELECT account_id, duration, event, quick_churn FROM lifetimes ORDER BY account_id LIMIT 5"""

COHORT_QUICK_CHURN_RATES = f"""
WITH {CLEANING_CTES}
SELECT partner_id, first_month, count(*) AS accounts, sum(event)::BIGINT AS churned,
    sum(quick_churn)::BIGINT AS quick_churners, quick_churners / accounts AS quick_churn_rate,
    count(*) FILTER (event = 0 AND duration <= 3) AS unsettled,
    datediff('month', first_month, (SELECT max(activity_month) FROM cleaned)) >= 6 AS mature
FROM lifetimes WHERE partner_id IS NOT NULL GROUP BY partner_id, first_month"""

RETENTION_CURVE = (
    f"WITH {CLEANING_CTES} SELECT * EXCLUDE (grp) FROM {_kaplan_meier_sql()}"
)

SEGMENT_RETENTION_CURVES = f"""
WITH {CLEANING_CTES}
SELECT grp[1] AS partner_id, grp[2] AS state, month, at_risk, events, survival_prob,
    min(month) FILTER (survival_prob <= 0.5 + 1e-9) OVER (PARTITION BY grp) AS median_lifetime
FROM {_kaplan_meier_sql("[partner_id, state]")} WHERE list_count(grp) = 2"""

ACTIVE_ACCOUNT_SURVIVAL = f"""
WITH {CLEANING_CTES}, curve AS {_kaplan_meier_sql(months="(SELECT unnest(range(max(duration) + 13)) FROM lifetimes)")}
SELECT account_id, horizon, duration, today.survival_prob AS survival_now, later.survival_prob AS survival_then,
    1 - survival_then / survival_now AS churn_prob
FROM lifetimes, unnest([1, 3, 6, 12]) t(horizon), curve today, curve later
WHERE event = 0 AND today.month = duration AND later.month = duration + horizon"""

HORIZON_BRIER_SCORES = f"""
WITH {CLEANING_CTES},
outcomes AS (
    SELECT partner_id, month AS horizon, 1 - survival_prob AS predicted,
        (event = 1 AND duration <= month)::INT AS outcome
    FROM lifetimes, {_kaplan_meier_sql()} WHERE month IN (1, 3, 6, 12) AND partner_id IS NOT NULL)
SELECT partner_id, horizon, count(*) AS accounts, predicted, avg(outcome) AS observed,
    avg((outcome - predicted) ** 2) AS brier
FROM outcomes GROUP BY ALL"""

CONCORDANCE_INDEX = f"""
WITH {CLEANING_CTES},
scorers(scorer, account_id, x) AS (
    SELECT 'first_deposit', account_id, total_deposit FROM first_rows
    UNION ALL SELECT 'first_handle', account_id, total_handle FROM first_rows
    UNION ALL SELECT 'served_score', account_id, -first(score ORDER BY score_ts, score DESC)
    FROM predictions WHERE {HAS_VALID_SCORE} GROUP BY account_id),
scored AS (SELECT scorer, x, duration, event FROM scorers JOIN lifetimes USING (account_id) WHERE x IS NOT NULL),
counted AS (
    SELECT scorer, count(*) AS n, count(*) FILTER (i.x < j.x) AS agreeing, count(*) FILTER (i.x = j.x) AS equal
    FROM scored i JOIN scored j USING (scorer)
    WHERE i.event = 1 AND (i.duration < j.duration OR (i.duration = j.duration AND j.event = 0)) GROUP BY ALL)
SELECT scorer, (SELECT count(*) FROM scored WHERE scored.scorer = t.scorer) AS accounts, coalesce(n, 0) AS pairs,
    coalesce(agreeing, 0) AS concordant, coalesce(equal, 0) AS tied, (agreeing + equal / 2) / n AS concordance
FROM unnest(['first_deposit', 'first_handle', 'served_score']) t(scorer) LEFT JOIN counted USING (scorer)"""

EXPECTED_LIFETIME_VALUE = f"""
WITH {CLEANING_CTES},
revenue AS (SELECT account_id, sum(coalesce(total_ngr, 0)) AS ngr FROM cleaned GROUP BY ALL),
expected AS (
    SELECT grp AS partner_id, 1 + sum(survival_prob) AS expected_months
    FROM {_kaplan_meier_sql("partner_id")} WHERE month < 60 GROUP BY ALL)
SELECT partner_id, count(*) AS accounts, expected_months, sum(ngr) / sum(duration + 1) AS monthly_ngr,
    expected_months * monthly_ngr AS lifetime_value
FROM lifetimes JOIN revenue USING (account_id) JOIN expected USING (partner_id)
GROUP BY partner_id, expected_months"""

SCORED_PLAYER_VALUE = f"""
WITH {CLEANING_CTES},
history AS (
    SELECT *, unnest([quick_churn || ' of all', quick_churn || ' of partner ' || partner_id]) AS kind
    FROM lifetimes JOIN (SELECT account_id, sum(coalesce(total_ngr, 0)) AS ngr FROM cleaned GROUP BY ALL)
    USING (account_id) WHERE event = 1 OR duration > 3),
expected AS (
    SELECT grp AS kind, 1 + sum(survival_prob) AS months FROM {_kaplan_meier_sql("kind", "range(60)", "history")} GROUP BY ALL),
worth AS (
    SELECT kind, months * (sum(ngr) / sum(duration + 1)) AS amount
    FROM history JOIN expected USING (kind) GROUP BY kind, months)
SELECT account_id, partner_id, score_ts, score,
    coalesce(quick.amount, all_quick.amount) AS value_if_quick,
    coalesce(staying.amount, all_staying.amount) AS value_if_staying,
    score * value_if_quick + (1 - score) * value_if_staying AS expected_value
FROM ({STREAM_LATEST_SCORES})
LEFT JOIN worth all_quick ON all_quick.kind = '1 of all'
LEFT JOIN worth all_staying ON all_staying.kind = '0 of all'
LEFT JOIN worth quick ON quick.kind = '1 of partner ' || partner_id
LEFT JOIN worth staying ON staying.kind = '0 of partner ' || partner_id"""
