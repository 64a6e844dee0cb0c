"""K-means clustering of segments by player behaviour."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, broadcast, col

from lapsewise.frames import aggregate, summarize, with_known
from lapsewise.functions.sql import literal
from lapsewise.operators.splits import SEED
from lapsewise.schemas import SEGMENT_KEY
from lapsewise.workspace import materialize

NUM_CLUSTERS = 8

# Maps each segment profile metric to the account column that it averages.
PROFILE_METRICS = {
    "quick_churn_rate": "quick_churn",
    "deposit_rate": "has_deposit",
    "mean_deposit_log": "total_deposit_log",
    "mean_handle_log": "total_handle_log",
}

_SEGMENTS_PER_PARTITION = 100_000
_MAX_ITERATIONS = 1_000
_MAX_INIT_ATTEMPTS = 10


def segment_profiles(accounts: DataFrame) -> DataFrame:
    """Return each segment's account count and `PROFILE_METRICS`, treating null values as 0."""
    mean_exprs = [
        f"avg(coalesce({column}, 0)) AS {metric}"
        for metric, column in PROFILE_METRICS.items()
    ]
    return aggregate(
        with_known(accounts, SEGMENT_KEY),
        SEGMENT_KEY,
        "count(*) AS accounts",
        *mean_exprs,
    )


def cluster_profiles(
    profiles: DataFrame,
    metrics: Sequence[str] = tuple(PROFILE_METRICS),
    num_clusters: int = NUM_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Add each segment's zero-based k-means `cluster_id` and its `distance` to the cluster centroid.

    Metrics are standardised across segments. There are fewer clusters only if there are fewer distinct profiles.
    """
    profiles = materialize(profiles)
    # Round to 12 decimals to remove floating-point noise from summation order, so that runs are reproducible.
    rounded_exprs = [f"round({metric}, 12)" for metric in metrics]
    n_segments, n_distinct, *moments = summarize(
        profiles,
        "count(*)",
        f"count(DISTINCT {', '.join(rounded_exprs)})",
        *(
            f"array(round(avg({x}), 12), round(stddev_pop({x}), 12))"
            for x in rounded_exprs
        ),
    )
    standardised = [
        f"({x} - {literal(mean)}) / {literal(stddev)}" if stddev else "0D"
        for x, (mean, stddev) in zip(rounded_exprs, moments)
    ]
    points = profiles.selectExpr("*", f"array({', '.join(standardised)}) AS point")
    if num_clusters == 1:
        assigned = points.selectExpr("*", "0 AS cluster_id")
    elif n_distinct > num_clusters:
        num_partitions = math.ceil(n_segments / _SEGMENTS_PER_PARTITION)
        partitioned_df = materialize(
            points.repartition(num_partitions, *SEGMENT_KEY).sortWithinPartitions(
                *SEGMENT_KEY
            )
        )
        assigned = _fit_k_means(partitioned_df, num_clusters, seed)
    else:
        distinct_points = points.selectExpr("sort_array(collect_set(point))").scalar()
        assigned = points.withColumn(
            "cluster_id",
            (array_position(distinct_points, col("point")) - 1).cast("int"),
        )

    dimensions = range(len(metrics))
    centroid_expr = (
        f"array({', '.join(f'avg(point[{i}])' for i in dimensions)}) AS centre"
    )
    distance_expr = f"sqrt({' + '.join(f'pow(point[{i}] - centre[{i}], 2)' for i in dimensions)}) AS distance"
    centroids = broadcast(aggregate(assigned, ["cluster_id"], centroid_expr))
    return assigned.join(centroids, "cluster_id").selectExpr(
        *profiles.columns, "cluster_id", distance_expr
    )


def _fit_k_means(points: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed in the rare case that a cluster ends up empty."""
    points = points.withColumn("features", array_to_vector(col("point")))
    estimator = KMeans(
        k=num_clusters, predictionCol="cluster_id", maxIter=_MAX_ITERATIONS, tol=1e-9
    )
    for attempt in range(_MAX_INIT_ATTEMPTS):
        model = estimator.setSeed(seed + attempt).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(points)
    raise ArithmeticError(
        f"No start of k-means gave {num_clusters} non-empty clusters."
    )
