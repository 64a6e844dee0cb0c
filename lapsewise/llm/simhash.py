"""SimHash fingerprints (Charikar, 2002) and Hamming distance search (Manku, Jain and Das Sarma, 2007).

If the 64 bits are split into b blocks, two fingerprints within Hamming distance d < b match on at least b - d
blocks. Joining on every combination of b - d blocks therefore finds all similar pairs.

A large near-duplicate cluster has too many similar pairs to enumerate, so callers connect it in two passes. They
first merge each fingerprint with a few random neighbours from `sample_similar_pairs`. That leaves only a linear
number of similar pairs between different components (Holm, King, Thorup, Zamir and Zwick, 2019), and
`find_cross_label_pairs` returns all of them, so no connection is missed.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from lapsewise.frames import aggregate, assign, lookup_side

FINGERPRINT_BITS = 64
# The block count is increased until random collisions put at most this many fingerprints in a bucket on average.
EXPECTED_BUCKET_SIZE = 32
# Buckets are split into chunks (packs) of about this many fingerprints, and tasks compare two chunks at a time.
PACK_SIZE = 256

# Counters are bit-packed into longs: sixteen 4-bit counters per run of features, two 32-bit counters per text.
_RUN = 7
_NIBBLE_MASK = 0x1111111111111111
_HALVES = 2**32 + 1


def simhash(df: DataFrame, key: Sequence[str], features: Column) -> DataFrame:
    """Return the `fingerprint` of each `key`'s `features` array and the number of `rows` with that key and array.

    A bit is set if it is set in the XXH64 hash of more than half of the features, so an empty array gives 0. Bits
    are counted in packed counters, first within short runs of features and then across runs, before any shuffle.
    """
    run_starts = sequence(lit(1), greatest(size("features"), lit(1)), lit(_RUN))
    runs = posexplode(
        transform(run_starts, lambda start: F.slice("features", start, _RUN))
    ).alias("number", "run")
    hashes = {
        f"hash{i}": f"IF(size(run) > {i}, xxhash64(get(run, {i})), 0L)"
        for i in range(_RUN)
    }
    nibbles = {
        f"nibbles{n}": " + ".join(
            f"(shiftright({h}, {n}) & {_NIBBLE_MASK})" for h in hashes
        )
        for n in range(4)
    }
    run_counts_df = assign(
        assign(df.select(*key, features.alias("features")).select(*key, runs), hashes),
        nibbles,
    )

    bit_count_exprs = [
        f"sum(shiftright(nibbles{bit % 4}, {bit - bit % 4}) & {15 * _HALVES}) AS ones{bit}"
        for bit in range(32)
    ]
    # With this bias added, a counter reaches 2^30 if and only if its bit is set in a majority of the hashes.
    bias_expr = f"({2**30 - 1} - sum(size(run)) DIV 2) * {_HALVES} AS head_start"
    fingerprint_expr = " | ".join(
        f"shiftleft(shiftright(ones{bit} + head_start, 30) & {_HALVES}, {bit})"
        for bit in range(32)
    )
    totals_df = aggregate(
        run_counts_df, key, *bit_count_exprs, bias_expr, "count_if(number = 0) AS rows"
    )
    return totals_df.selectExpr(*key, f"{fingerprint_expr} AS fingerprint", "rows")


def block_masks(fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `max_distance` match under at least one.

    The number of `fingerprints` only affects cost: at distance 3, 4 masks of 16 bits handle two million
    fingerprints, and 20 masks of 32 bits handle a hundred billion.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError(f"The distance must be from 0 to 8 bits, not {max_distance}.")
    n_blocks = max_distance + 1
    while fingerprints > EXPECTED_BUCKET_SIZE * 2 ** (
        FINGERPRINT_BITS * (n_blocks - max_distance) / n_blocks
    ):
        n_blocks += 1
    single_block_masks = [
        (1 << FINGERPRINT_BITS * (i + 1) // n_blocks)
        - (1 << FINGERPRINT_BITS * i // n_blocks)
        for i in range(n_blocks)
    ]
    masks = map(sum, combinations(single_block_masks, n_blocks - max_distance))
    return [
        mask - 2**FINGERPRINT_BITS if mask >> (FINGERPRINT_BITS - 1) else mask
        for mask in masks
    ]


def sample_similar_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return similar pairs (`a`, `b`) by sampling one random neighbour per distinct `fingerprint` and bucket.

    Every fingerprint with a neighbour within `max_distance` appears in some pair. The input is scanned several times.
    """
    neighbours_df = _find_bucket_neighbours(
        fingerprints.select("fingerprint"), max_distance, "fingerprint"
    )
    salt = xxhash64("fingerprint", "bucket")
    candidates = transform(
        "partners.fingerprint", lambda b: struct(xxhash64(salt, b), b.alias("b"))
    )
    sampled_df = neighbours_df.groupBy("fingerprint", "bucket").agg(
        F.min(array_min(candidates))["b"].alias("b")
    )
    return sampled_df.select(
        least("fingerprint", "b").alias("a"), greatest("fingerprint", "b").alias("b")
    ).distinct()


def find_cross_label_pairs(labelled_df: DataFrame, max_distance: int) -> DataFrame:
    """Return all pairs (`a`, `b`) of (`fingerprint`, `label`) structs within `max_distance` whose labels differ.

    Equal fingerprints count as a match. The input must have distinct rows and is scanned several times.
    """
    neighbours_df = _find_bucket_neighbours(
        labelled_df.select("fingerprint", "label"), max_distance, "label"
    )
    pairs_df = neighbours_df.select(
        struct("fingerprint", "label").alias("a"), explode("partners").alias("b")
    )
    return pairs_df.filter("a.label < b.label").distinct()


def _find_bucket_neighbours(
    members_df: DataFrame, max_distance: int, differing_col: str
) -> DataFrame:
    """Find each member's `partners` per `bucket` and chunk: rows within `max_distance` that differ in `differing_col`."""

    def with_neighbours(member: Column) -> Column:
        def is_neighbour(other: Column) -> Column:
            distance = bit_count(other["fingerprint"].bitwiseXOR(member["fingerprint"]))
            return (distance <= max_distance) & (
                other[differing_col] != member[differing_col]
            )

        return struct(
            member.alias("member"), F.filter("others", is_neighbour).alias("partners")
        )

    matches = F.filter(
        transform("members", with_neighbours), lambda entry: size(entry["partners"]) > 0
    )
    chunk_pairs_df = _self_join_chunks(_chunk_buckets(members_df, max_distance))
    return chunk_pairs_df.select("bucket", inline(matches)).select(
        "member.*", "bucket", "partners"
    )


def _chunk_buckets(members_df: DataFrame, max_distance: int) -> DataFrame:
    """Bucket rows by masked fingerprint and split each bucket into `packs` chunks of `members`, indexed by `pack`."""
    masks = block_masks(members_df.count(), max_distance)
    buckets = array(
        *(
            xxhash64(lit(i), col("fingerprint").bitwiseAND(mask))
            for i, mask in enumerate(masks)
        )
    )
    bucketed_df = members_df.withColumn("bucket", explode(buckets))
    skewed_buckets_df = (
        bucketed_df.groupBy("bucket")
        .agg(ceil(count("*") / PACK_SIZE).alias("packs"))
        .filter("packs > 1")
    )
    bucketed_df = bucketed_df.join(
        lookup_side(skewed_buckets_df), "bucket", "left"
    ).fillna({"packs": 1})
    # Repartition first: a task holds few rows of any one chunk, so map-side aggregation would only enlarge the shuffle.
    salted_df = bucketed_df.withColumn(
        "pack", pmod(xxhash64(*members_df.columns), "packs")
    ).repartition("bucket", "pack")
    return salted_df.groupBy("bucket", "pack", "packs").agg(
        collect_list(struct(*members_df.columns)).alias("members")
    )


def _self_join_chunks(packs: DataFrame) -> DataFrame:
    """Self-join the chunks within each `bucket`, returning each pair as `members` and `others`.

    The join key includes both chunk indices, so no task reads a whole bucket. Same-chunk pairs need no shuffle.
    """
    same_chunk_df = packs.filter(size("members") > 1).select(
        "bucket", "members", col("members").alias("others")
    )
    other_chunk = explode(array_remove(sequence(lit(0), col("packs") - 1), col("pack")))
    left_df = packs.filter("packs > 1").select(
        "bucket", "pack", other_chunk.alias("opposite"), "members"
    )
    right_df = left_df.toDF("bucket", "opposite", "pack", "others").hint("merge")
    return same_chunk_df.union(
        left_df.join(right_df, ["bucket", "pack", "opposite"]).select(
            *same_chunk_df.columns
        )
    )
