"""Join-based connected components using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from lapsewise.frames import lookup_side
from lapsewise.workspace import stage


def label_connected_components(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Assign the same `label` to all rows of a connected component. `edges_df` connects labels `a` and `b`.

    Each iteration maps every label to the minimum of itself and its neighbours under a new random ordering. This
    shrinks any graph by a constant fraction, so even a path graph converges in a logarithmic number of iterations,
    and converged components drop out. Neighbours are only aggregated, so a high-degree vertex's adjacency list is
    never collected in one task.
    """
    active_edges_df = stage(
        edges_df.filter("a != b").selectExpr("stack(2, a, b, b, a) AS (a, b)")
    )
    for seed in count():
        if active_edges_df.isEmpty():
            return df
        min_neighbour_df = active_edges_df.groupBy("a").agg(
            min_by("b", xxhash64("b", lit(seed))).alias("b")
        )
        updates_df = min_neighbour_df.filter(
            xxhash64("b", lit(seed)) < xxhash64("a", lit(seed))
        )
        mapping_df = lookup_side(updates_df.toDF("moved_from", "moved_to"))
        df = _remap_labels(df, "label", mapping_df)
        active_edges_df = stage(
            _remap_labels(
                _remap_labels(active_edges_df, "a", mapping_df), "b", mapping_df
            )
            .filter("a != b")
            .distinct()
        )


def _remap_labels(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = df.join(mapping_df, col(column) == col("moved_from"), "left")
    return joined_df.withColumn(column, coalesce("moved_to", column)).drop(
        "moved_from", "moved_to"
    )
