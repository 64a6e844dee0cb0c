"""Per-segment Markdown model cards covering configuration, training data, accuracy and open concerns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from lapsewise.frames import aggregate, with_known
from lapsewise.functions.numbers import exceeds
from lapsewise.functions.sql import quote_columns, literal
from lapsewise.operators.accuracy import accuracy
from lapsewise.operators.health import HealthThresholds
from lapsewise.operators.validation import validate_configs
from lapsewise.operators.versions import get_current_versions
from lapsewise.schemas import SEGMENT_KEY
from lapsewise.workspace import concurrently, materialize

MIN_TRAINING_ACCOUNTS = 100
MIN_OUTCOMES = 30

_CARD_TEMPLATE = """\
# Quick-churn model: %s, %s

Estimates from a player's first month the chance of leaving within three months. Use it to rank players \
for retention offers; it does not tell why they leave.

## Model
- Serving: %s
- Run: %s, trained %s (usable versions: %s)
- Boosted trees: %s, of depth %s, at learning rate %s
- Numeric inputs: %s
- Categorical inputs: %s

## Settings
- Status: %s
- Target: %s
- Training rows: %s
- Drift reference: %s

## Accuracy
| | Training (%s to %s) | In service in this segment |
| --- | --- | --- |
| Labelled rows | %s | %s |
| AUC-ROC | %s | %s |
| Average precision | %s | %s |
| Brier score | %s | %s |
| Calibration error | | %s |

## Concerns
- %s
"""


def build_model_cards(
    runs: DataFrame,
    configs: DataFrame,
    predictions: DataFrame,
    thresholds: HealthThresholds = HealthThresholds(),
) -> DataFrame:
    """Return one row per segment that has a config or a model, with key metrics, `concerns` and `card`.

    A segment with no usable run of its own falls back to the global model. Serving metrics cover only the
    selected run's predictions in that segment, and degradation is reported as a concern only once at least
    `MIN_OUTCOMES` of them are labelled.
    """
    has_min_outcomes = f"n_records >= {MIN_OUTCOMES}"
    concern_rules = {
        "The segment's settings are not usable for training.": "config_status != 'ok'",
        "The segment has no usable model of its own.": "model_scope != 'segment'",
        "The model's inputs are not recorded.": "model IS NOT NULL AND model.numeric_cols IS NULL",
        "The model was trained on few accounts.": f"model.n_train < {MIN_TRAINING_ACCOUNTS}",
        "Too few outcomes are known to judge the model in service.": f"({has_min_outcomes}) IS NOT TRUE",
        "The model ranks worse than in training; consider retraining.": (
            f"{has_min_outcomes} AND {exceeds('model.auc_roc - auc_roc', thresholds.auc_drop)}"
        ),
        "The probabilities are badly scaled; consider recalibration.": (
            f"{has_min_outcomes} AND {exceeds('ece', thresholds.calibration_error)}"
        ),
    }
    concern_exprs = ", ".join(
        f"IF({condition}, {literal(text)}, NULL)"
        for text, condition in concern_rules.items()
    )
    metadata = _join_segment_metadata(runs, configs, predictions)
    return metadata.selectExpr(
        "*", f"array_compact(array({concern_exprs})) AS concerns"
    ).selectExpr(
        *SEGMENT_KEY,
        "config_status",
        "model_scope",
        "model.run_id",
        "model.trained_at",
        "model.n_train",
        "model.auc_roc AS training_auc",
        "coalesce(n_records, 0) AS served_records",
        "auc_roc AS served_auc",
        "concerns",
        f"{_card_text_expr()} AS card",
    )


def _join_segment_metadata(
    runs: DataFrame, configs: DataFrame, predictions: DataFrame
) -> DataFrame:
    versions, serving_metrics = concurrently(
        runs.sparkSession,
        lambda: materialize(get_current_versions(runs)),
        lambda: accuracy(predictions, [*SEGMENT_KEY, "run_id"]),
    )
    non_key_cols = quote_columns(
        name for name in versions.columns if name not in SEGMENT_KEY
    )
    models = versions.selectExpr(*SEGMENT_KEY, f"struct({non_key_cols}) AS own")
    global_model = (
        models.filter("partner_id IS NULL AND state IS NULL").select("own").scalar()
    )
    segment_configs = aggregate(
        with_known(validate_configs(configs), SEGMENT_KEY),
        SEGMENT_KEY,
        "min(struct(status, target_col, train_query, ref_bucket)) AS config",
    )
    return (
        segment_configs.join(with_known(models, SEGMENT_KEY), list(SEGMENT_KEY), "full")
        .withColumn("model", coalesce("own", global_model))
        .selectExpr(
            "*",
            "model.run_id",
            "coalesce(config.status, 'unconfigured') AS config_status",
            "IF(own IS NOT NULL, 'segment', IF(model IS NOT NULL, 'global', 'none')) AS model_scope",
        )
        .join(serving_metrics, [*SEGMENT_KEY, "run_id"], "left")
    )


def _card_text_expr() -> str:
    def format_metric(value: str) -> str:
        return f"format_number({value}, 3)"

    serving_expr = """CASE model_scope WHEN 'segment' THEN 'its own model'
        WHEN 'global' THEN 'the model of all segments' ELSE 'no model' END"""
    fields = [
        *SEGMENT_KEY,
        serving_expr,
        *("model.run_id", "model.trained_at", "model.versions"),
        *("model.n_estimators", "model.max_depth", "model.learning_rate"),
        *(
            "array_join(model.numeric_cols, ', ')",
            "array_join(model.categorical_cols, ', ')",
        ),
        *(
            "config_status",
            "config.target_col",
            "config.train_query",
            "config.ref_bucket",
        ),
        *(
            "model.data_start",
            "model.data_end",
            "model.n_train",
            "coalesce(n_records, 0)",
        ),
        *(
            format_metric(prefix + name)
            for name in ("auc_roc", "auc_pr", "brier")
            for prefix in ("model.", "")
        ),
        format_metric("ece"),
        r"IF(size(concerns) = 0, 'None.', array_join(concerns, '\n- '))",
    ]
    format_args = ", ".join(
        f"coalesce(nullif(trim(string({field})), ''), 'unknown')" for field in fields
    )
    return f"format_string({literal(_CARD_TEMPLATE)}, {format_args})"
