"""DuckDB SQL equivalents of the `monitoring` queries that need no model fitting or sampling."""

from lapsewise.queries.evaluation_sql import CURRENT_MODEL_VERSIONS
from lapsewise.queries.inputs_sql import (
    CLEANING_CTES,
    DEPOSIT_SAMPLES,
    IS_EVALUABLE,
    divergence_sql,
    metrics,
    score_bins_sql,
    labelled_window_sql,
)
from lapsewise.queries.maintenance_sql import BACKFILLED_PREDICTIONS
from lapsewise.queries.modelling_sql import VALIDATED_CONFIGS_CTES

_FEATURES = "['total_deposit_log', 'total_handle_log', 'abs_ngr_log']"

_SERVED_VALUES_CTE = f"""
served AS (
    SELECT partner_id, state, unnest({_FEATURES}) AS feature,
        unnest([feature_total_deposit_log, feature_total_handle_log, feature_abs_ngr_log]) AS value
    FROM {labelled_window_sql()})"""


def _segmented_window_sql(source: str) -> str:
    return f"(FROM {labelled_window_sql(source=source)} WHERE partner_id IS NOT NULL AND state IS NOT NULL)"


def _segment_accuracy_sql(source: str) -> str:
    return f"""SELECT grp[1] AS partner_id, grp[2] AS state, * EXCLUDE (grp)
FROM {metrics(_segmented_window_sql(source), "[partner_id, state]")}"""


def _segment_drift_sql(source: str) -> str:
    samples_sql = f"(SELECT partner_id, state, {DEPOSIT_SAMPLES} FROM {_segmented_window_sql(source)} GROUP BY 1, 2)"
    return f"""SELECT DATE '2024-04-15' AS snapshot, partner_id, state, n_current, kl AS psi_total_deposit_log
FROM {divergence_sql(samples_sql)}"""


def _health_summary_sql(snapshot: str) -> str:
    window_sql = labelled_window_sql(snapshot)
    return f"""SELECT DATE '{snapshot}' AS snapshot, 60 AS window_days, auc_roc, auc_pr, brier, ece,
    kl AS psi_total_deposit_log, n_records
FROM {metrics(window_sql, "0")}, {divergence_sql(f"(SELECT {DEPOSIT_SAMPLES} FROM {window_sql})")}"""


def _control_table_sql(source: str) -> str:
    return f"""
WITH versions AS (SELECT partner_id, state, auc_roc AS trained_auc FROM ({CURRENT_MODEL_VERSIONS})),
measured AS (
    SELECT partner_id, state, snapshot, n_records, auc_roc,
        coalesce(trained_auc, (SELECT trained_auc FROM versions WHERE partner_id IS NULL AND state IS NULL))
            AS benchmark_auc,
        ece, psi_total_deposit_log
    FROM ({_segment_accuracy_sql(source)}) JOIN ({_segment_drift_sql(source)}) USING (partner_id, state)
    LEFT JOIN versions USING (partner_id, state))
SELECT *, (round(benchmark_auc - auc_roc, 9) > 0.05 OR round(psi_total_deposit_log, 9) > 0.2) IS TRUE
        AS needs_retrain,
    (round(ece, 9) > 0.05) IS TRUE AS needs_recalibration
FROM measured"""


LABELLED_WINDOW = f"""
SELECT * EXCLUDE (run_id) REPLACE (
    if(isfinite(feature_total_deposit_log), feature_total_deposit_log, NULL) AS feature_total_deposit_log,
    if(isfinite(feature_total_handle_log), feature_total_handle_log, NULL) AS feature_total_handle_log,
    if(isfinite(feature_abs_ngr_log), feature_abs_ngr_log, NULL) AS feature_abs_ngr_log)
FROM {labelled_window_sql()}"""

SEGMENT_ACCURACY = _segment_accuracy_sql("predictions")

RELIABILITY_CURVE = f"SELECT * EXCLUDE (grp) FROM {score_bins_sql(f'(SELECT 0 AS grp, * FROM {labelled_window_sql()})')}"

WEEKLY_ROLLING_METRICS = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(score_ts)::DATE, max(score_ts)::DATE, INTERVAL 1 DAY)) AS midnight
    FROM predictions),
windows AS (
    FROM calendar JOIN predictions ON score_ts BETWEEN midnight - INTERVAL 60 DAY AND midnight
    WHERE isodow(midnight) = 1 AND {IS_EVALUABLE})
SELECT grp AS snapshot, * EXCLUDE (grp, ece) FROM {metrics("windows", "midnight::DATE")}"""

FEATURE_DRIFT = f"""
WITH {_SERVED_VALUES_CTE},
samples AS (
    SELECT name AS feature,
        (SELECT list(value) FROM served WHERE feature = name AND isfinite(value)) AS cur,
        (SELECT list(value) FROM ref_sample WHERE feature = name AND isfinite(value)) AS ref
    FROM unnest({_FEATURES}) t(name))
FROM {divergence_sql("samples")}"""

SEGMENT_DRIFT = _segment_drift_sql("predictions")

TOP_DRIFTING_SEGMENTS = f"""
SELECT row_number() OVER (ORDER BY round(psi_total_deposit_log, 9) DESC, partner_id, state)::INT AS drift_rank,
    * EXCLUDE (snapshot)
FROM ({SEGMENT_DRIFT}) WHERE psi_total_deposit_log IS NOT NULL QUALIFY drift_rank <= 5"""

READ_REFERENCE_FILES = """
WITH documents AS (
    SELECT file_id, ref_bucket, try_cast(content AS JSON) AS document FROM reference_files
    WHERE json_type(document) = 'OBJECT' AND list_has_all(['ARRAY'], json_type(document, '$.*'))
        AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(document, '$.*[*]'))),
members AS (
    SELECT file_id, ref_bucket, unnest(json_keys(document)) AS feature,
        generate_subscripts(json_keys(document), 1) AS member_no,
        try_cast(unnest(json_extract(document, '$.*')) AS DOUBLE[]) AS elements
    FROM documents),
last_members AS (FROM members QUALIFY member_no = max(member_no) OVER (PARTITION BY file_id, feature))
FROM (
    SELECT file_id, ref_bucket, feature, generate_subscripts(elements, 1)::INT - 1 AS element_no,
        unnest(elements) AS value
    FROM last_members)
WHERE value IS NOT NULL"""

OWN_REFERENCE_DRIFT = f"""
WITH {_SERVED_VALUES_CTE}, {VALIDATED_CONFIGS_CTES},
ours AS (
    SELECT partner_id, state, feature, ref_bucket, list(value) FILTER (isfinite(value)) AS cur
    FROM served JOIN checked_configs USING (partner_id, state) WHERE status = 'ok' GROUP BY ALL),
theirs AS (
    SELECT ref_bucket, feature, list(value) AS ref FROM ({READ_REFERENCE_FILES})
    WHERE isfinite(value) GROUP BY ALL)
SELECT partner_id, state, feature, n_current, n_reference, kl, (kl > 0.2) IS TRUE AS drifted
FROM {divergence_sql("(FROM ours LEFT JOIN theirs USING (ref_bucket, feature))")}"""

PARTNER_TRAINING_DRIFT = f"""
WITH {CLEANING_CTES}, {_SERVED_VALUES_CTE},
ours AS (SELECT partner_id, feature, list(round(value, 9)) FILTER (isfinite(value)) AS cur FROM served GROUP BY ALL),
trained AS (UNPIVOT features ON total_deposit_log, total_handle_log, abs_ngr_log INTO NAME feature VALUE value),
theirs AS (SELECT partner_id, feature, list(round(value, 9)) AS ref FROM trained GROUP BY ALL)
FROM {divergence_sql("(FROM ours LEFT JOIN theirs USING (partner_id, feature))")} WHERE partner_id IS NOT NULL"""

MODEL_HEALTH_CHECK = _health_summary_sql("2024-04-15")

APPEND_METRICS_LOG = f"""
({_health_summary_sql("2024-04-08")} UNION ALL {MODEL_HEALTH_CHECK} UNION ALL {MODEL_HEALTH_CHECK})
UNION ALL BY NAME FROM metrics_history"""

RETRAIN_CONTROL_TABLE = _control_table_sql("predictions")

NIGHTLY_MONITORING_CYCLE = f"""
WITH updated AS {BACKFILLED_PREDICTIONS}
FROM ({_control_table_sql("updated")}) JOIN (
    SELECT partner_id, state, count(*) FILTER (backfilled) AS n_backfilled
    FROM {labelled_window_sql(source="updated")} GROUP BY ALL
) USING (partner_id, state)"""
