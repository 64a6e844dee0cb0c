"""Test shard balance, key reassignment when the hash tree changes, and shard output files."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from lapsewise.llm.sharding import (
    Shard,
    build_uniform_tree,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import collect_sorted_rows

NUM_KEYS = 50_000


def count_shard_moves(
    spark, old_tree: list[Shard], new_tree: list[Shard]
) -> list[tuple[int, int, int]]:
    key = col("id")
    return collect_sorted_rows(
        spark.range(NUM_KEYS)
        .groupBy(
            shard_for_key(key, old_tree).alias("a"),
            shard_for_key(key, new_tree).alias("b"),
        )
        .count()
    )


def test_adding_shard_in_new_region_moves_keys_only_to_that_shard(spark):
    moves = [
        (new, n)
        for old, new, n in count_shard_moves(
            spark, build_uniform_tree(24), build_uniform_tree(25)
        )
        if old != new
    ]
    assert {new for new, _ in moves} == {24}
    assert sum(n for _, n in moves) == pytest.approx(NUM_KEYS / 25, rel=0.1)


def test_increasing_shard_weight_moves_keys_only_towards_that_shard(spark):
    tree = build_uniform_tree(24)
    reweighted_tree = [tree[0]._replace(weight=4.0), *tree[1:]]
    shared_levels = {
        shard.number: sum(a == b for a, b in zip(shard[:3], tree[0])) for shard in tree
    }
    shard_sizes = Counter()
    for old, new, n in count_shard_moves(spark, tree, reweighted_tree[::-1]):
        assert old == new or shared_levels[new] > shared_levels[old]
        shard_sizes[new] += n
    assert shard_sizes == pytest.approx(
        {shard.number: NUM_KEYS * shard.weight / 27 for shard in reweighted_tree},
        rel=0.1,
    )


def test_shard_files_contain_all_rows_in_contiguous_slots(
    spark, tmp_path, any_partitioning
):
    docs_df = documents(
        spark, [*((i, "the same text") for i in range(200)), *make_edge_case_rows()]
    )
    written_df = write_shards(
        docs_df, build_uniform_tree(5, 2, 2), str(tmp_path / "shards")
    )
    assert collect_sorted_rows(written_df.drop("shard", "slot")) == collect_sorted_rows(
        docs_df.drop("shard")
    )
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots_per_file = sorted(
            pq.ParquetFile(file).read()["slot"].to_pylist()
            for file in shard_dir.glob("*.parquet")
        )
        assert sum(slots_per_file, []) == list(range(sum(map(len, slots_per_file))))
    assert written_df.select("shard").distinct().count() == 5


@pytest.mark.parametrize(
    "tree", [[], [Shard("a", "b", 0, 0.0)], [Shard("a", "b", 0), Shard("a", "c", 0)]]
)
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError, match="tree"):
        shard_for_key(lit(1), tree)
