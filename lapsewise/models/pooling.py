"""Pooled models for segments that have too few accounts to train their own."""

from pyspark.sql import DataFrame

from lapsewise.frames import lookup_side, summarize
from lapsewise.functions.sql import literal
from lapsewise.models.boosting import Inputs
from lapsewise.models.clustering import (
    NUM_CLUSTERS,
    PROFILE_METRICS,
    cluster_profiles,
    segment_profiles,
)
from lapsewise.models.group_boosting import (
    MAX_FIT_ROWS,
    fit_boosters,
    require_fitted,
    with_own_model_score,
)
from lapsewise.models.trees import BoostingParams
from lapsewise.operators.splits import with_holdout
from lapsewise.schemas import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    SEGMENT_KEY,
    TARGET_COLUMN,
)
from lapsewise.workspace import materialize

# A pool holds only a fraction of the accounts, so fewer and shallower trees perform better on held-out rows.
POOL_PARAMS = BoostingParams(n_estimators=150, max_depth=3)
# With fewer training accounts than this, trees mostly fit noise.
MIN_TRAINING_ACCOUNTS = 2_000
# Prior weight, in accounts, used to shrink a segment's profile towards the overall mean.
SMOOTHING_ACCOUNTS = 20

# Exclude the churn rate: clustering small segments by their labels would group them by sampling noise.
_BEHAVIOUR_METRICS = {
    metric: column
    for metric, column in PROFILE_METRICS.items()
    if column != TARGET_COLUMN
}


def pooled_scores(
    accounts: DataFrame,
    segments: DataFrame,
    min_accounts: int = MIN_TRAINING_ACCOUNTS,
    num_pools: int = NUM_CLUSTERS,
    params: BoostingParams = POOL_PARAMS,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Score every account in `segments` with the most specific model that has enough training accounts.

    `model_scope` identifies the training data: `segment` for the segment's own accounts, `pool` for its cluster of
    similar segments, and `global` for all segments. `n_train` is the number of those accounts. A stratified test set
    is excluded from pooling and training, so that it can be used for evaluation. Each model is fitted on at most
    `max_fit_rows` of its training accounts.
    """
    inputs = Inputs()
    segment_keys = lookup_side(segments.select(*SEGMENT_KEY))
    columns = (
        "account_id",
        *SEGMENT_KEY,
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
        TARGET_COLUMN,
    )
    segment_accounts = with_holdout(
        materialize(accounts.select(*columns).join(segment_keys, list(SEGMENT_KEY))),
        TARGET_COLUMN,
    )
    train_df = segment_accounts.filter("NOT is_test")
    routes = lookup_side(
        _route_segments_to_models(
            _assign_pools(train_df, segment_keys, num_pools), min_accounts, num_pools
        )
    )

    train_by_model = train_df.join(routes, list(SEGMENT_KEY)).selectExpr(
        "* EXCEPT (model_id)", "explode(feeds) AS model_id"
    )
    boosters = require_fitted(
        fit_boosters(train_by_model, inputs, TARGET_COLUMN, params, max_fit_rows)
    )
    scored = with_own_model_score(
        segment_accounts.join(routes.drop("feeds"), list(SEGMENT_KEY)), boosters, inputs
    )
    return scored.select(
        "account_id",
        *SEGMENT_KEY,
        "pool_id",
        "model_scope",
        "n_train",
        TARGET_COLUMN,
        "is_test",
        "score",
    )


def _assign_pools(
    train_df: DataFrame, segments: DataFrame, num_pools: int
) -> DataFrame:
    overall_means = summarize(
        train_df,
        *(f"avg(coalesce({column}, 0))" for column in _BEHAVIOUR_METRICS.values()),
    )
    smoothed_exprs = [
        f"{literal(mean)} + coalesce(({m} - {literal(mean)}) * accounts / (accounts + {SMOOTHING_ACCOUNTS}), 0) {m}"
        for m, mean in zip(_BEHAVIOUR_METRICS, overall_means)
    ]
    profiles = segment_profiles(train_df).join(segments, list(SEGMENT_KEY), "right")
    smoothed_profiles = profiles.selectExpr(
        *SEGMENT_KEY, "coalesce(accounts, 0) AS accounts", *smoothed_exprs
    )
    return cluster_profiles(
        smoothed_profiles, list(_BEHAVIOUR_METRICS), num_pools
    ).withColumnRenamed("cluster_id", "pool_id")


def _route_segments_to_models(
    pooled_segments: DataFrame, min_accounts: int, num_pools: int
) -> DataFrame:
    """Return each segment's scoring `model_id` and, in `feeds`, the models that are trained on its accounts.

    Pool models use their pool id, the global model takes the next id, and segment models follow. The window
    functions run over the configured segments, not their accounts.
    """
    segment_model_id = (
        f"{num_pools} + row_number() OVER (ORDER BY accounts DESC, partner_id, state)"
    )
    choice_expr = f"""CASE
        WHEN accounts >= {min_accounts} THEN ('segment' AS model_scope, own_id AS model_id, accounts AS n_train)
        WHEN in_pool >= {min_accounts} THEN ('pool' AS model_scope, pool_id AS model_id, in_pool AS n_train)
        ELSE ('global' AS model_scope, {num_pools} AS model_id, in_all AS n_train)
    END AS choice"""
    feeds_expr = f"array_intersect(array(own_id, pool_id, {num_pools}), collect_set(choice.model_id) OVER ()) AS feeds"
    return (
        pooled_segments.selectExpr(
            "*",
            f"{segment_model_id} AS own_id",
            "sum(accounts) OVER (PARTITION BY pool_id) AS in_pool",
            "sum(accounts) OVER () AS in_all",
        )
        .selectExpr("*", choice_expr)
        .selectExpr(*SEGMENT_KEY, "pool_id", "choice.*", feeds_expr)
    )
