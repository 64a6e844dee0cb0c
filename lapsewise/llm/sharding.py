"""CRUSH-style sharding over a weighted tree of regions, racks and shards (Weil, Brandt, Miller and Maltzahn, 2006).

Each level uses weighted rendezvous hashing: the document ID and each child's name are hashed to an exponential
variate with rate equal to the child's weight, and the child with the lowest value is selected. Children are therefore
selected in proportion to their weights, and reweighting never moves a document between two unchanged siblings.
"""

import json
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    log,
    struct,
    transform,
    xxhash64,
)

from lapsewise.llm.documents import require_document_columns
from lapsewise.llm.ordering import (
    random_key,
    hash_to_unit_interval,
    with_exclusive_prefix_sum,
)
from lapsewise.sources.tables import write_parquet

TREE_DEPTH = 3


class Shard(NamedTuple):
    """A leaf of the shard tree. The weight of a rack or region is the sum of its shards' weights."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region moves documents only to that shard. Adding one to an existing region also moves
    some documents to that region's other shards.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(f"region-{n // shards_per_region}", f"rack-{n // shards_per_rack}", n)
        for n in range(n_shards)
    ]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the number of the shard that `key` maps to. Null keys are hashed like any other value."""
    if (
        not tree
        or len({shard.number for shard in tree}) < len(tree)
        or not all(shard.weight > 0 for shard in tree)
    ):
        raise ValueError(
            "A tree needs at least one shard, distinct shard numbers and positive weights."
        )

    def score_child(child: Column) -> Column:
        score = (
            -log(hash_to_unit_interval(random_key(key, child["name"])))
            / child["weight"]
        )
        return struct(score, child["name"], child["below"].alias("below"))

    schema = "int"
    for _ in range(TREE_DEPTH):
        schema = f"array<struct<name: string, weight: double, below: {schema}>>"
    node = from_json(lit(json.dumps(_build_subtree(sorted(tree), 1))), schema)
    for _ in range(TREE_DEPTH):
        node = array_min(transform(node, score_child))["below"]
    return node


def _build_subtree(shards: list[Shard], level: int) -> list[dict] | int:
    if level > TREE_DEPTH:
        return shards[0].number
    children = {
        path: list(members)
        for path, members in groupby(shards, lambda shard: shard[:level])
    }
    return [
        {
            "name": json.dumps(path),
            "weight": sum(s.weight for s in members),
            "below": _build_subtree(members, level + 1),
        }
        for path, members in children.items()
    ]


def assign_shards(docs: DataFrame, tree: Sequence[Shard], seed: int = 7) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard in random order.

    The shard depends only on the ID, so null and empty texts are assigned like any other, and rows with the same ID
    (including null) get adjacent slots in the same shard. Numbering a large shard is distributed across tasks.
    """
    require_document_columns(docs)
    doc_id = col("doc_id")
    keyed_df = docs.select(
        shard_for_key(doc_id, tree).alias("shard"),
        random_key(doc_id, seed).alias("key"),
        struct("*").alias("row"),
    )
    indexed_df = with_exclusive_prefix_sum(
        keyed_df, "shard", "key", lit(1), [col("row.doc_id"), xxhash64("row.text")]
    )
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("total_before"))
    )
    return indexed_df.withColumn("row", row).select("row.*")


def write_shards(docs: DataFrame, tree: Sequence[Shard], path: str) -> DataFrame:
    """Write the `assign_shards` output as Parquet partitioned by `shard`, each file sorted by `slot`, and read it back."""
    return write_parquet(
        assign_shards(docs, tree).sortWithinPartitions("shard", "slot"), path, ["shard"]
    )
