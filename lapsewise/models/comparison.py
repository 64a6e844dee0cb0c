"""Cross-validation of boosted trees against a random forest and a logistic regression."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.frames import aggregate, lookup_side, stacked, summarize
from lapsewise.functions.numbers import sigmoid, zero_if_missing
from lapsewise.functions.sql import literal
from lapsewise.models.boosting import Inputs, fit_boosted_model
from lapsewise.models.logistic import fit_logistic, linear_predictor
from lapsewise.models.trees import BoostingParams
from lapsewise.operators.accuracy import accuracy
from lapsewise.operators.splits import SEED, with_folds
from lapsewise.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGET_COLUMN
from lapsewise.workspace import concurrently, materialize

NUM_FOLDS = 5
MODELS = ("boosted", "forest", "logistic")
# Prior weight, in accounts, used to shrink a category's churn rate towards the overall rate.
TARGET_ENCODING_SMOOTHING = 20

_TRAINING = "fold != model_id"
_HELD_OUT = "fold = model_id"
_PREDICTORS = (
    *map(zero_if_missing, NUMERIC_FEATURES),
    *(f"{name}_rate" for name in CATEGORICAL_FEATURES),
)


def cross_validated_scores(
    accounts: DataFrame,
    folds: int = NUM_FOLDS,
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Return each account's `fold` and its out-of-fold score from each of the three models."""
    columns = ("account_id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, TARGET_COLUMN)
    spark = accounts.sparkSession
    encoded_df = _target_encode_by_fold(
        materialize(with_folds(accounts.select(*columns), TARGET_COLUMN, folds)), folds
    )
    # Each fit scans its copy of the data many times, so materialize the copies separately.
    fold_dfs = concurrently(
        spark,
        *(
            partial(materialize, encoded_df.filter(f"model_id = {fold}"))
            for fold in range(folds)
        ),
    )
    coefficients, *scored_dfs = concurrently(
        spark,
        lambda: fit_logistic(
            reduce(DataFrame.union, fold_dfs).filter(_TRAINING),
            TARGET_COLUMN,
            _PREDICTORS,
            "model_id",
        ),
        *(partial(_with_tree_scores, fold_df, folds, params) for fold_df in fold_dfs),
    )
    logistic_expr = sigmoid(linear_predictor(coefficients, _PREDICTORS, "model_id"))
    return reduce(DataFrame.union, scored_dfs).selectExpr(
        "account_id",
        TARGET_COLUMN,
        "fold",
        "score_boosted",
        "score_forest",
        f"coalesce({logistic_expr}, overall_rate) AS score_logistic",
    )


def fold_metrics(scores: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Compute AUC-ROC, average precision and Brier score for each model and fold."""
    unpivoted_df = stacked(
        scores,
        {name: f"score_{name}" for name in models},
        ["fold", TARGET_COLUMN],
        "model",
    )
    labelled = unpivoted_df.selectExpr(
        "model", "fold", f"{TARGET_COLUMN} AS label", "value AS score"
    )
    return accuracy(labelled, ["model", "fold"]).select(
        "model", "fold", "auc_roc", "auc_pr", "brier"
    )


def _target_encode_by_fold(accounts: DataFrame, folds: int) -> DataFrame:
    """Replicate each account for each fold's model and target-encode its categories as smoothed churn rates.

    Target encoding keeps the forest and the regression at eight features. Each rate excludes both the model's
    held-out fold and the account's own fold, so no label leaks into its own features.
    """
    fold_count_exprs = ", ".join(
        f"struct(count_if(fold = {i}) AS n, count_if(fold = {i} AND {TARGET_COLUMN} = 1) AS churned)"
        for i in range(folds)
    )

    def sum_other_folds(count_template: str) -> str:
        return " + ".join(
            f"IF({i} IN (fold, model_id), 0, {count_template.format(i)})"
            for i in range(folds)
        )

    def by_model_and_fold(expr: str) -> str:
        return f"transform({literal(range(folds))}, model_id -> transform({literal(range(folds))}, fold -> {expr}))"

    totals = summarize(accounts, f"array({fold_count_exprs})")[0]
    other_fold_totals = [
        [[t for i, t in enumerate(totals) if i not in (a, b)] for b in range(folds)]
        for a in range(folds)
    ]
    prior_rates = [
        [
            (sum(t.churned for t in rest) + 1) / (sum(t.n for t in rest) + 2)
            for rest in row
        ]
        for row in other_fold_totals
    ]
    prior_expr = f"{literal(prior_rates)}[model_id][fold]"
    churned_expr = sum_other_folds("tallies[{}].churned")
    count_expr = sum_other_folds("tallies[{}].n")
    rate_expr = f"({churned_expr} + {TARGET_ENCODING_SMOOTHING} * {prior_expr}) / ({count_expr} + {TARGET_ENCODING_SMOOTHING})"

    # Compute the rates once per category, then join them to the accounts.
    stack_args = ", ".join(f"'{name}', {name}" for name in CATEGORICAL_FEATURES)
    unpivoted_df = accounts.selectExpr(
        "*", f"stack({len(CATEGORICAL_FEATURES)}, {stack_args}) AS (source, category)"
    )
    counts = aggregate(
        unpivoted_df, ["source", "category"], f"array({fold_count_exprs}) AS tallies"
    )
    rates = lookup_side(
        counts.selectExpr(
            "source", "category", f"{by_model_and_fold(rate_expr)} AS rates"
        )
    )

    joined_df = accounts
    for name in CATEGORICAL_FEATURES:
        feature_rates = rates.filter(f"source = '{name}'").selectExpr(
            f"category AS {name}_key", f"rates AS {name}_by"
        )
        joined_df = joined_df.join(feature_rates, F.expr(f"{name} <=> {name}_key"))
    return joined_df.selectExpr(
        "*", f"explode({literal(range(folds))}) AS model_id"
    ).selectExpr(
        *accounts.columns,
        "bigint(model_id) AS model_id",
        f"{prior_expr} AS overall_rate",
        *(f"{name}_by[model_id][fold] AS {name}_rate" for name in CATEGORICAL_FEATURES),
    )


def _with_tree_scores(copy: DataFrame, folds: int, params: BoostingParams) -> DataFrame:
    """Fit boosted trees and a random forest for one fold, and return its held-out accounts with both scores."""
    vector = array_to_vector(F.expr(f"array({', '.join(_PREDICTORS)})"))
    train_df, holdout_df = (
        copy.filter(condition).withColumn("features", vector)
        for condition in (_TRAINING, _HELD_OUT)
    )
    boosted = fit_boosted_model(
        train_df, Inputs(), TARGET_COLUMN, params, side_by_side=folds
    )
    forest = RandomForestClassifier(
        labelCol=TARGET_COLUMN,
        numTrees=50,
        maxDepth=6,
        minInstancesPerNode=20,
        seed=SEED,
    )
    scored = forest.fit(train_df).transform(
        boosted.with_score(holdout_df, "score_boosted")
    )
    forest_score = (1 - vector_to_array("probability")[0]).alias("score_forest")
    return materialize(scored.select(*copy.columns, "score_boosted", forest_score))
