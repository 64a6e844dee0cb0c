"""Test line deduplication against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import regex
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    greatest,
    levenshtein,
    lit,
    raise_error,
)
from lapsewise.llm.edit_distance import (
    chunked_edit_distance,
    lines_within_edit_distance,
    count_missing_fragments,
    words_within_edit_distance,
)
from lapsewise.llm.line_buckets import split_buckets, with_buckets
from lapsewise.llm.line_dedup import _filter_similar_pairs, dedup_lines
from tests.llm.corpus import (
    find_connected_components,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows


def edit_similarity(a: str, b: str) -> float:
    b_chars = np.array(list(b))
    offsets = np.arange(len(b) + 1)
    row = offsets
    for i, char in enumerate(a, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (b_chars != char)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return round(1 - row[-1] / max(len(a), len(b)), 9)


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    normalized_lines = {
        (doc_id is None, doc_id or 0, text, line_number): " ".join(words)
        for doc_id, text, *_ in rows
        for line_number, line in enumerate((text or "").split("\n"))
        if (words := regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))
    }
    distinct_lines = sorted(set(normalized_lines.values()), key=len)
    # Prune pairs by length, since the length difference is a lower bound on the edit distance.
    candidate_pairs = [
        (a, b) for a, b in combinations(distinct_lines, 2) if 5 * len(a) >= 4 * len(b)
    ]
    components = find_connected_components(
        distinct_lines,
        [pair for pair in candidate_pairs if edit_similarity(*pair) >= 0.8],
    )
    first_occurrences = {
        components[line]: line_key
        for line_key, line in sorted(normalized_lines.items(), reverse=True)
    }
    removed_keys = set(normalized_lines) - set(first_occurrences.values())
    results = []
    for doc_id, text, *_ in rows:
        doc_lines = text.split("\n") if text else []
        retained_lines = [
            line
            for line_number, line in enumerate(doc_lines)
            if (doc_id is None, doc_id or 0, text, line_number) not in removed_keys
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(doc_lines),
                len(doc_lines) - len(retained_lines),
            )
        )
    return sorted(results, key=repr)


def test_keeps_one_line_per_connected_component(spark):
    rng = random.Random(5)
    words = generate_text(1, 110).split()
    edited = [
        " ".join([*words[:i], *["typo"] * (i % 3), *words[i + 1 :]])
        for i in range(0, 110, 3)
    ]
    # Permutations of the same words share a fingerprint, but only the two similar orderings are near-duplicates.
    shuffled = rng.sample(words, len(words))
    reordered = [
        " ".join(order)
        for order in (shuffled, shuffled[1:] + shuffled[:1], sorted(words))
    ]
    footers = ["All rights reserved.", "ALL RIGHTS -- reserved!\r", "---", ""]
    rows = [
        (i, f"{generate_text(100 + i, 12)}\n{line}\n{footers[i % 4]}")
        for i, line in enumerate(edited + reordered)
    ]
    rows += [
        (500, "twice\n\nTwice\ntwice"),
        (501, "all rights reserved"),
        (None, "twice"),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    result_df = dedup_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_lines", "n_removed_lines"]
    actual = collect_sorted_rows(
        result_df, "doc_id", "text", "n_lines", "n_removed_lines"
    )
    assert actual == brute_force_line_dedup(rows)
    retained_lines = {
        line for _, text, *_ in actual for line in (text or "").split("\n")
    }
    assert (
        len(retained_lines & set(edited)) < len(edited) / 2
        and len(retained_lines & set(reordered)) == 2
    )


def test_detects_near_duplicates_across_line_lengths(spark):
    # The lines and typos are synthetic.
    lines = [
        "hello",
        "hallo",
        "contact us",
        "kontakt us",
        "read the newsletter",
        "read the newsleter",
    ]
    for seed, length in enumerate([4, 5, 8, 9, 12, 19, 30, 60] * 4):
        words, pos = generate_text(seed, length).split(), seed * 7 % length
        replacement = [
            ["typo"],
            [],
            [words[pos], "so"],
            [words[pos][0], words[pos][1:]],
        ][seed // 8]
        lines += [
            " ".join(words),
            " ".join([*words[:pos], *replacement, *words[pos + 1 :]]),
        ]
    for length in (25, 49, 97):
        words = generate_text(length, length, "cc").split()
        lines += [
            " ".join(words),
            " ".join(word if i % 12 else "typo" for i, word in enumerate(words)),
        ]
    rows = list(enumerate(lines))
    actual = collect_sorted_rows(
        dedup_lines(documents(spark, rows)),
        "doc_id",
        "text",
        "n_lines",
        "n_removed_lines",
    )
    assert (
        actual == brute_force_line_dedup(rows)
        and sum(n_removed for *_, n_removed in actual) > 30
    )


def test_similarity_filter_matches_levenshtein_distance(spark):
    rng = random.Random(2)
    lines = [
        rng.choices(["a", "ab", "abc", "bäc"], k=rng.randint(1, 7)) for _ in range(70)
    ]
    pairs = list(combinations(range(len(lines)), 2))
    nodes_df = make_df(spark, enumerate(lines), "node bigint, words array<string>")
    similar_df = _filter_similar_pairs(
        make_df(spark, pairs, "a bigint, b bigint"), nodes_df, 0.8
    )
    assert set(collect_sorted_rows(similar_df, "a", "b")) == {
        (a, b)
        for a, b in pairs
        if edit_similarity(" ".join(lines[a]), " ".join(lines[b])) >= 0.8
    }


def test_chunked_distance_is_upper_bound_and_threshold_check_is_exact(spark):
    # The lines and typos are synthetic.
    rng, rows = random.Random(3), []
    for seed in range(60):
        words = (
            generate_text(seed, 120).split()
            if seed < 40
            else ["spam", "spam", "späm"] * seed
        )
        edited = list(words)
        for _ in range(3 if seed < 20 else seed):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randint(0, 2)] = ["tÿpo"] * rng.randint(0, 2)
        rows.append((seed, words, edited))
    left, right = col("one"), col("other")
    a = array_join(left, " ")
    b = array_join(right, " ")
    pairs_df = make_df(spark, rows, "seed int, one array<string>, other array<string>")
    distance = col("distance")
    max_distance = (F.length(a) / 5).cast("int")
    threshold_checks = words_within_edit_distance(
        left, right, distance
    ), words_within_edit_distance(left, right, greatest(distance - 1, lit(0)))
    distances_df = pairs_df.withColumn("distance", levenshtein(a, b))
    for (
        seed,
        exact_distance,
        chunked_distance,
        within_limit,
        within_lower_limit,
    ) in collect_sorted_rows(
        distances_df.select(
            "seed",
            distance,
            chunked_edit_distance(a, b, max_distance),
            *threshold_checks,
        )
    ):
        assert (
            within_limit
            and within_lower_limit == (exact_distance == 0)
            and (chunked_distance is None or chunked_distance >= exact_distance)
        )
        assert seed >= 20 or chunked_distance <= 2 * exact_distance


def test_split_buckets_assigns_keys_to_columns_by_range(spark):
    keys = [[2**63 - 1, 0, -1, -(2**63), 2**62, 2**62 - 1], [5], []]
    split_df = split_buckets(
        make_df(spark, enumerate(keys), "line int, buckets array<bigint>"), list("abcd")
    )
    assert collect_sorted_rows(split_df) == [
        (0, [-(2**63)], [-1], [0, 2**62 - 1], [2**62, 2**63 - 1]),
        (1, [], [], [5], []),
        (2, [], [], [], []),
    ]


def test_rejects_partially_overlapping_lines_without_quadratic_comparison(
    spark, monkeypatch
):
    # The lines are synthetic.
    passage = generate_text(0, 40, "bb")
    lines = [
        (
            f"{generate_text(i, 40, 'cc')} {passage}"
            if i % 2
            else f"{passage} {generate_text(i, 40, 'cc')}"
        )
        for i in range(20)
    ]
    nodes_df = make_df(
        spark, enumerate(map(str.split, lines)), "node bigint, words array<string>"
    )
    pairs_df = make_df(spark, [(i, i + 1) for i in range(19)], "a bigint, b bigint")
    monkeypatch.setattr(
        F,
        "call_function",
        lambda name, *_: raise_error(f"{name} was needed").cast("int"),
    )
    assert collect_sorted_rows(_filter_similar_pairs(pairs_df, nodes_df, 0.8)) == []


def test_missing_fragment_filter_has_no_false_negatives(spark):
    # The lines and typos are synthetic.
    rng = random.Random(4)
    alphabet = "abcdeäдé語言𐐨"
    rows = []
    for seed in range(600):
        line = rng.choices(alphabet, k=rng.randint(1, 150))
        edited = (
            rng.choices(alphabet, k=seed % 3 * 8)
            + line[seed % 5 * 4 : len(line) - seed % 2 * 8]
        )
        for _ in range(rng.randint(0, 12)):
            pos = rng.randint(0, len(edited))
            edited[pos : pos + rng.randint(0, 1)] = rng.choices(
                alphabet, k=rng.randint(0, 1)
            )
        rows.append(("".join(line), "".join(edited) or "a"))
    pairs_df = make_df(spark, rows, "a string, b string").withColumn(
        "distance", levenshtein("a", "b")
    )
    a, b, distance = map(col, pairs_df.columns)
    threshold_checks = lines_within_edit_distance(
        a, b, distance
    ), lines_within_edit_distance(a, b, greatest(distance - 1, lit(0)))
    result_df = pairs_df.select(
        distance, count_missing_fragments(a, b, distance), *threshold_checks
    )
    for (
        exact_distance,
        n_missing,
        within_limit,
        within_lower_limit,
    ) in collect_sorted_rows(result_df):
        assert (
            n_missing <= exact_distance
            and within_limit
            and within_lower_limit == (exact_distance == 0)
        )


def test_buckets_include_a_band_for_each_hash_ring_segment(spark):
    def spark_xxhash64(*parts: bytes) -> int:
        seed = 42
        for part in parts:
            seed = xxhash.xxh64_intdigest(part, seed)
        return seed - (seed >> 63 << 64)

    def compute_band_hashes(line: str, ngram_size: int, band_size: int) -> set[int]:
        padding = b" " * (ngram_size // 2 - 1)
        text = padding + line.encode() + padding
        hash_ring = sorted(
            {
                spark_xxhash64(text[i : i + ngram_size])
                for i in range(max(len(text) - ngram_size + 1, 1))
            }
        )
        band_starts = [
            i
            for i in range(len(hash_ring))
            if len(hash_ring) > band_size
            and (i == 0 or hash_ring[i] >> 59 != hash_ring[i - 1] >> 59)
        ]
        return {
            spark_xxhash64(
                *(
                    h.to_bytes(8, "little", signed=True)
                    for h in (hash_ring * 2)[i : i + band_size]
                )
            )
            for i in band_starts
        }

    lines = [
        (generate_text(n, n, lang),) for n in range(1, 90) for lang in ("aa", "cc")
    ] + [("spam " * 99 + "spam",)]
    for line, buckets in collect_sorted_rows(
        with_buckets(make_df(spark, lines, "words string"), 0.8)
    ):
        band_configs = (
            [(4, 5)] * (len(line) <= 64)
            + [(8, 3)] * (len(line) <= 320)
            + [(8, 4)] * (len(line) >= 256)
        )
        expected = set().union(
            *(compute_band_hashes(line, *config) for config in band_configs)
        )
        assert expected <= set(buckets) and (
            len(line) <= 64 or len(buckets) - len(expected) in (2, 4)
        )
