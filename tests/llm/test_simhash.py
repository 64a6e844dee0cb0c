"""Test SimHash block search, connected components and document deduplication against an all-pairs comparison."""

import random
from itertools import combinations, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, lit

from lapsewise.llm import simhash
from lapsewise.llm.components import label_connected_components
from lapsewise.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    find_connected_components,
    documents,
    lower_ascii,
    make_edge_case_rows,
    reference_simhash,
    generate_text,
    split_words,
)
from tests.support import make_df, collect_sorted_rows


@given(st.integers(0, 10**12), st.sets(st.integers(0, 63), max_size=3))
def test_block_masks_tolerate_any_three_flipped_bits(n_fingerprints, flipped_bits):
    difference = sum(1 << bit for bit in flipped_bits)
    assert any(
        mask & difference == 0 for mask in simhash.block_masks(n_fingerprints, 3)
    )


def test_splitting_skewed_bucket_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PACK_SIZE", 16)
    fingerprints = random.Random(1).sample(range(-(2**12), 0), 300)
    similar_pairs = {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= 3
    }
    labelled_df = make_df(
        spark,
        [(fingerprint, fingerprint) for fingerprint in fingerprints],
        "fingerprint bigint, label bigint",
    )
    assert (
        set(
            collect_sorted_rows(
                simhash.find_cross_label_pairs(labelled_df, 3), "a.label", "b.label"
            )
        )
        == similar_pairs
    )

    sampled_pairs = collect_sorted_rows(simhash.sample_similar_pairs(labelled_df, 3))
    assert set(sampled_pairs) <= similar_pairs and len(sampled_pairs) <= 4 * len(
        fingerprints
    ) < len(similar_pairs)
    assert {node for pair in sampled_pairs for node in pair} == {
        node for pair in similar_pairs for node in pair
    }


def test_skewed_bucket_self_join_covers_each_pair_once_in_small_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "PACK_SIZE", 16)
    single_bucket_df = spark.range(400).select(
        lit(7).cast("long").alias("fingerprint"), col("id").alias("label")
    )
    chunk_pairs = (
        simhash._self_join_chunks(simhash._chunk_buckets(single_bucket_df, 0))
        .select("members.label", "others.label")
        .collect()
    )
    assert max(len(chunk) for chunk_pair in chunk_pairs for chunk in chunk_pair) <= 32
    assert sorted(
        pair for chunk_pair in chunk_pairs for pair in product(*chunk_pair)
    ) == list(product(range(400), repeat=2))


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = (
        [(i, i + 1) for i in range(40)]
        + [(100, 100 + i) for i in range(60)]
        + [(200, 201), (201, 200)]
    )
    nodes_df = spark.range(203).withColumn("label", col("id"))
    labelled_df = label_connected_components(
        nodes_df, make_df(spark, edges, "a bigint, b bigint")
    )
    components = {
        frozenset(row[1])
        for row in labelled_df.groupBy("label").agg(collect_list("id")).collect()
    }
    assert components == set(find_connected_components(range(203), edges).values())


def make_near_duplicate_rows() -> list[tuple]:
    base_words = generate_text(1, 300).split()
    edited_texts = [
        " ".join([*base_words[:i], f"edit{i}", *base_words[i + 1 :]])
        for i in range(0, 300, 3)
    ]
    short_texts = [
        "One",
        "ONE ",
        "one two",
        "one\ttwo\n",
        "a b c",
        "a b c d",
        "a b c a b c a b c",
        "Ä",
        "ä",
    ]
    texts = [
        *edited_texts,
        *[generate_text(2, 50)] * 60,
        *(generate_text(seed, seed) for seed in range(3, 30)),
        *short_texts,
    ]
    return [*enumerate(texts), *make_edge_case_rows(), (None, generate_text(2, 50))]


def brute_force_simhash_dedup(rows: list[tuple]) -> list[tuple]:
    fingerprints = []
    for row in rows:
        words = split_words(lower_ascii(row[1]))
        fingerprints.append(
            reference_simhash(
                [
                    " ".join(words[i : i + 3])
                    for i in range(max(len(words) - 2, bool(words)))
                ]
            )
        )
    similar_pairs = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    ]
    components = find_connected_components(range(len(rows)), similar_pairs)
    canonical_ids = [
        min((rows[j][0] for j in components[i] if rows[j][0] is not None), default=None)
        for i in components
    ]
    return sorted(zip((row[0] for row in rows), fingerprints, canonical_ids), key=repr)


def test_groups_match_transitive_closure_of_similar_pairs(spark):
    actual = near_duplicate_groups(
        documents(spark, make_near_duplicate_rows())
    ).collect()
    expected = brute_force_simhash_dedup(make_near_duplicate_rows())
    assert (
        sorted(
            (
                (doc_id, fingerprint % 2**64, canonical_id)
                for doc_id, fingerprint, canonical_id in actual
            ),
            key=repr,
        )
        == expected
    )
    assert (
        len({fingerprint for _, fingerprint, _ in expected})
        > len({canonical_id for *_, canonical_id in expected}) + 30
    )


def test_keeps_exactly_one_row_per_group(spark):
    docs_df = documents(spark, make_near_duplicate_rows())
    deduplicated_df = drop_near_duplicates(docs_df)
    canonical_docs = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, canonical_id in brute_force_simhash_dedup(
            make_near_duplicate_rows()
        )
        if doc_id == canonical_id
    }
    rows = collect_sorted_rows(deduplicated_df)
    assert deduplicated_df.columns == docs_df.columns and set(rows) <= set(
        collect_sorted_rows(docs_df)
    )
    assert sorted((row[0] for row in rows), key=repr) == sorted(
        (doc_id for doc_id, _ in canonical_docs), key=repr
    )


def test_rejects_out_of_range_hamming_distance():
    with pytest.raises(ValueError, match="distance"):
        simhash.block_masks(10, 64)
