"""DuckDB SQL reference implementations of the exact (non-approximate) queries in `evaluation`."""

from lapsewise.queries.inputs_sql import CLEANING_CTES, IS_EVALUABLE, metrics

_PREDICTED_LABELS_CTE = f"decided AS (SELECT *, (score >= 0.5)::INT AS predicted FROM predictions WHERE {IS_EVALUABLE})"


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


CONFUSION_MATRIX = f"""
WITH {_PREDICTED_LABELS_CTE}
SELECT label, predicted, count(score) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(label, predicted) LEFT JOIN decided USING (label, predicted)
GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
WITH {_PREDICTED_LABELS_CTE},
counts AS (
    SELECT c, count(*) FILTER (label = c AND predicted = c) AS hits, count(*) FILTER (predicted = c) AS flagged,
        count(*) FILTER (label = c) AS n
    FROM range(2) t(c) LEFT JOIN decided ON true GROUP BY c),
classes AS (
    SELECT *, {_safe_divide_sql("hits", "flagged")} AS p, {_safe_divide_sql("hits", "n")} AS r, {_safe_divide_sql("2 * p * r", "p + r")} AS f
    FROM counts)
SELECT c::VARCHAR AS entry, p AS "precision", r AS recall, f AS f1, n AS support FROM classes
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', {_safe_divide_sql("sum(p * n)", "sum(n)")}, {_safe_divide_sql("sum(r * n)", "sum(n)")},
    {_safe_divide_sql("sum(f * n)", "sum(n)")}, sum(n)::BIGINT FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, {_safe_divide_sql("sum(hits)", "sum(n)")}, sum(n)::BIGINT FROM classes"""

THRESHOLD_TRADEOFF = f"""
SELECT partner_id, pct::INT AS threshold_pct,
    count(*) FILTER (score >= pct / 100 AND label = 1) AS tp,
    count(*) FILTER (score >= pct / 100 AND label = 0) AS fp,
    count(*) FILTER (score < pct / 100 AND label = 1) AS fn,
    count(*) FILTER (score < pct / 100 AND label = 0) AS tn,
    {_safe_divide_sql("tp", "tp + fp")} AS "precision", {_safe_divide_sql("tp", "tp + fn")} AS recall,
    {_safe_divide_sql("fp", "fp + tn")} AS false_alarm_rate
FROM predictions, range(101) t(pct) WHERE {IS_EVALUABLE} AND partner_id IS NOT NULL GROUP BY partner_id, pct"""

ROC_CURVE = f"""
WITH {_PREDICTED_LABELS_CTE},
steps AS (SELECT score, sum(label) AS ones, sum(1 - label) AS zeros FROM decided GROUP BY score),
points AS (
    SELECT score AS threshold, sum(zeros) OVER w::BIGINT AS fp, sum(ones) OVER w::BIGINT AS tp
    FROM steps WINDOW w AS (ORDER BY score DESC)
    QUALIFY lag(score) OVER w IS NULL OR lead([ones, zeros]) OVER w IS DISTINCT FROM [ones, zeros]
    UNION ALL SELECT NULL, 0, 0),
rates AS (SELECT *, fp / nullif(max(fp) OVER (), 0) AS fpr, tp / nullif(max(tp) OVER (), 0) AS tpr FROM points),
strips AS (
    SELECT *, (fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2 AS strip
    FROM rates WINDOW w AS (ORDER BY fp, tp))
SELECT * EXCLUDE (strip), sum(strip) OVER () AS area FROM strips"""

LABEL_COVERAGE = f"""
WITH {CLEANING_CTES}
SELECT p.partner_id, date_trunc('month', score_ts)::DATE AS score_month, count(*) AS n_rows,
    count(label) AS labelled, count(*) FILTER (label IS NULL AND (event = 1 OR duration > 3)) AS overdue,
    count(*) FILTER (label IS NULL AND event = 0 AND duration <= 3) AS pending,
    count(*) FILTER (label IS NULL AND event IS NULL) AS unmatched, count(label) / count(*) AS labelled_share
FROM predictions p LEFT JOIN lifetimes USING (account_id) WHERE p.partner_id IS NOT NULL GROUP BY ALL"""


def _json_number_sql(json_col: str, path: str, sql_type: str = "DOUBLE") -> str:
    allowed_types = (
        "'BIGINT', 'UBIGINT', 'DOUBLE'"
        if sql_type == "DOUBLE"
        else "'BIGINT', 'UBIGINT'"
    )
    return f"if(json_type({json_col}, '$.{path}') IN ({allowed_types}), try_cast({json_col}->>'$.{path}' AS {sql_type}), NULL)"


def _json_string_array_sql(path: str) -> str:
    element_type_check = (
        f"list_has_all(['VARCHAR', 'NULL'], json_type(meta, '$.{path}[*]'))"
    )
    return f"if(json_type(meta, '$.{path}') = 'ARRAY' AND {element_type_check}, meta->>'$.{path}[*]', NULL)"


_USABLE_RUNS = f"""(
FROM (
    SELECT run_id, partner_id, state, trained_at, {_json_number_sql("metrics", "auc_roc")} AS auc_roc,
        {_json_number_sql("metrics", "auc_pr")} AS auc_pr, {_json_number_sql("metrics", "brier")} AS brier,
        {_json_number_sql("metrics", "n_train", "BIGINT")} AS n_train, {_json_string_array_sql("numeric_cols")} AS numeric_cols,
        {_json_string_array_sql("categorical_cols")} AS categorical_cols,
        {_json_number_sql("meta", "xgb_params.max_depth", "INT")} AS max_depth
    FROM (SELECT *, try_cast(metrics_json AS JSON) AS metrics, try_cast(meta_json AS JSON) AS meta FROM model_runs))
WHERE auc_roc BETWEEN 0 AND 1)"""

CURRENT_MODEL_VERSIONS = f"""
SELECT run_id, partner_id, state, trained_at, count(*) OVER (PARTITION BY partner_id, state) AS versions,
    auc_roc, auc_pr, brier, n_train, numeric_cols, categorical_cols, max_depth
FROM {_USABLE_RUNS}
QUALIFY row_number() OVER (PARTITION BY partner_id, state ORDER BY trained_at DESC, run_id DESC) = 1"""

MODEL_VERSION_ACCURACY = f"""
WITH {_PREDICTED_LABELS_CTE},
periods AS (SELECT run_id, min(score_ts) AS first_scored, max(score_ts) AS last_scored FROM decided GROUP BY ALL)
SELECT run_id, n_records, first_scored, last_scored, served.auc_roc, served.auc_pr, served.brier,
    trained.auc_roc AS benchmark_auc, (trained.auc_roc - served.auc_roc > 0.05) IS TRUE AS degraded
FROM periods JOIN {metrics("decided", "run_id")} served ON grp = run_id
LEFT JOIN {_USABLE_RUNS} trained USING (run_id)"""
