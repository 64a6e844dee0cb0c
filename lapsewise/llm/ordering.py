"""Deterministic random ordering of rows, and prefix sums over that order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, shiftright, xxhash64

from lapsewise.frames import lookup_side
from lapsewise.workspace import shuffle_partitions, stage

MAX_RANGES = 2**14


def random_key(value: Column, seed: int | Column) -> Column:
    """Return a seeded hash to use as a random sort key, stable across runs and integer types."""
    return xxhash64(lit(seed), value.cast("string"))


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1), preserving order."""
    return (shiftright(hash_value, 12) + 2**51 + 0.5) / 2**52


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_col: str,
    key_col: str,
    amount: Column,
    tie_breakers: Sequence[Column] = (),
) -> DataFrame:
    """Add `total_before`, the sum of `amount` over the group's preceding rows, by hash `key_col` and `tie_breakers`.

    Hashes are uniformly distributed, so equal-width hash ranges split a group of any size into balanced partitions.
    Rows are range-partitioned and summed within each range, then offset by the totals of the group's preceding
    ranges. `group_col` must not contain nulls.
    """
    n_ranges = min(shuffle_partitions(df.sparkSession), MAX_RANGES)
    ranged_df = df.withColumn(
        "key_range", floor(hash_to_unit_interval(col(key_col)) * n_ranges)
    )
    partition_columns = [group_col, "key_range"]
    group_window = Window.partitionBy(group_col).orderBy("key_range")
    totals = ranged_df.groupBy(*partition_columns).agg(F.sum(amount).alias("total"))
    offsets = totals.select(
        *partition_columns,
        (F.sum("total").over(group_window) - col("total")).alias("range_offset")
    )
    range_window = (
        Window.partitionBy(*partition_columns)
        .orderBy(key_col, *tie_breakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranged_df.repartitionByRange(*partition_columns)
        .withColumn("total_before", F.sum(amount).over(range_window) - amount)
        .join(lookup_side(offsets), partition_columns)
        .select(
            *df.columns,
            (col("range_offset") + col("total_before")).alias("total_before")
        )
    )


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_label: int, seed: int
) -> DataFrame:
    """Sample up to `max_per_label` documents per label, returning `text`, `label` and a zero-based `rank`.

    `labels` has `doc_id` and `label` columns; rows with a null in either are ignored. Sampling reads no text, and
    only the sampled texts are shuffled. If an id has several texts, the first in sort order is used. Texts are
    deduplicated within each label.
    """
    keyed_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .distinct()
        .withColumn("key", random_key(col("doc_id"), seed))
    )
    ranked = with_exclusive_prefix_sum(
        stage(keyed_labels), "label", "key", lit(1), [col("doc_id")]
    )
    sampled = ranked.select(
        "doc_id", "label", col("total_before").alias("rank")
    ).filter(col("rank") < max_per_label)
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        lookup_side(sampled), "doc_id"
    )
    deduplicated = texts.groupBy("label", "rank").agg(F.min("text").alias("text"))
    return stage(deduplicated.groupBy("label", "text").agg(F.min("rank").alias("rank")))
