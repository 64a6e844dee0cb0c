"""Test winnowing-based decontamination against a brute-force n-gram search."""

import random
import re
from itertools import groupby

import pytest

from lapsewise.llm import decontamination
from lapsewise.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import documents, lower_ascii, make_edge_case_rows, generate_text
from tests.support import make_df, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def brute_force_contamination(
    doc_id: int | None, text: str | None, benchmark_items: list[tuple]
) -> tuple:
    ngram_index = {}
    for item_id, item in benchmark_items:
        item = tokenize(item)
        for i in range(max(len(item) - 12, bool(item))):
            ngram_index.setdefault(item[i : i + 13], set()).add(
                "" if item_id is None else str(item_id)
            )
    words, matched_positions, matched_ids = tokenize(text), set(), set()
    for ngram_size in set(map(len, ngram_index)):
        for i in range(len(words) - ngram_size + 1):
            if item_ids := ngram_index.get(words[i : i + ngram_size]):
                matched_positions |= set(range(i, i + ngram_size))
                matched_ids |= item_ids
    runs = [
        list(run)
        for is_match, run in groupby(range(len(words)), matched_positions.__contains__)
        if is_match
    ]
    spans = [(run[0], run[-1] + 1) for run in runs]
    return (
        doc_id,
        len(words),
        len(matched_positions),
        spans,
        sorted(matched_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("gram_words, filter_cells", [(8, 2**21), (2, 1)])
def test_find_contamination_matches_brute_force(
    spark, monkeypatch, gram_words, filter_cells
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(3)
    long_item_words = generate_text(1, 40).split()
    # Random texts over a two-word vocabulary produce overlapping matches, near misses and tied hashes.
    binary_texts = [
        " ".join(rng.choices("xy", k=rng.randint(13, 70))) for _ in range(60)
    ]
    items = [
        (1, " ".join(long_item_words)),
        (1, "Capital of, X1?"),
        (10, "zebra"),
        (2, "z " * 20),
        (None, "nameless item"),
    ]
    items += [
        (3, None),
        (4, "?!"),
        (5, " ".join(long_item_words[3:15])),
        *enumerate(binary_texts[:15], 20),
    ]
    texts = [
        " ".join(long_item_words[5:17]),
        " ".join(long_item_words[5:18]).upper(),
        f"{generate_text(2, 300)}\n{'-'.join(long_item_words[:13])}",
    ]
    texts += [
        "capital OF x1",
        "zebra " + "a " * 19,
        "zebra " + "a " * 20,
        "z " * 50,
        "a nameless item",
        "zebraé",
    ]
    rows = [
        *enumerate(texts + binary_texts[15:]),
        *make_edge_case_rows(),
        (9007, " ".join(long_item_words)),
        (None, "zebra"),
    ]
    result_df = find_contamination(
        documents(spark, rows),
        make_df(spark, items, BENCHMARK_SCHEMA),
        gram_words=gram_words,
    )
    actual = [
        (*row[:3], list(map(tuple, row.spans)), *row[4:]) for row in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        (brute_force_contamination(*row[:2], items) for row in rows), key=repr
    )


def test_drops_only_contaminated_rows(spark):
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            (9007, f"{generate_text(1, 20)} {generate_text(2, 100)}"),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, make_df(spark, [(1, generate_text(1, 20))], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns and collect_sorted_rows(
        clean_df
    ) == collect_sorted_rows(documents(spark, make_edge_case_rows()))


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [(1, 2, 0, [], [], False)]
