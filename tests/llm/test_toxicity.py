"""Test that the Kneser-Ney models are valid distributions and detect synthetic insults in held-out texts."""

import random
from itertools import product

import numpy as np
import pytest

from lapsewise.llm import toxicity
from lapsewise.llm.toxicity import BigramModelTables, fit_toxicity_model
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, label int"
# The last insult is a bigram whose words are non-toxic on their own.
INSULTS = ("Grobnik!", "zarfle", "soggy turnip")


def make_example_text(i: int) -> str:
    rng = random.Random(i)
    words = generate_text(i, 60 + i % 50).split()
    for phrase in ["soggy bread", "raw turnip"] + [INSULTS[i % 3]] * 2 * (i % 4 == 0):
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def assert_valid_distributions(tables: BigramModelTables) -> None:
    for direct, backoff, continuation in zip(
        tables.direct, tables.backoff, tables.continuation
    ):
        assert (
            continuation.sum() == pytest.approx(1, abs=1e-4) and continuation.min() > 0
        )
        assert backoff + np.bincount(
            tables.bigrams >> 32, direct[:-1], len(backoff)
        ) == pytest.approx(1, abs=1e-4)


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        *((i, make_example_text(i)) for i in range(800)),
        *make_edge_case_rows(),
        (900, " ".join([make_example_text(600)] * 50)),
    ]
    labels = [
        *((i, int(i % 4 == 0)) for i in range(600)),
        (9001, 1),
        (9002, 0),
        (9006, 0),
        (9007, None),
        (None, 1),
    ]
    return documents(spark, rows), make_df(spark, labels, LABELS_SCHEMA)


def test_classifies_held_out_texts(corpus):
    model = fit_toxicity_model(*corpus)
    assert_valid_distributions(model.tables)
    rows = model.score(corpus[0]).collect()
    scores = {row.doc_id: row for row in rows}
    assert len(rows) == 801 + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert (
        np.mean([(scores[i].score >= 0.5) == (i % 4 == 0) for i in range(600, 800)])
        >= 0.99
    )
    assert (
        scores[9001].score == scores[9002].score == pytest.approx(0.25, abs=0.01)
        and scores[9005].score < 0.5
    )
    assert scores[900].toxic_log_likelihood == pytest.approx(
        scores[600].toxic_log_likelihood, rel=0.02
    )


def test_pruning_moves_probability_mass_to_backoff(corpus):
    tables = fit_toxicity_model(*corpus, max_examples=100, max_entries=150).tables
    assert 0 < len(tables.words) <= 150 and 0 < len(tables.bigrams) <= 150
    assert_valid_distributions(tables)


def test_retains_rare_toxic_bigram_among_a_million_more_frequent_bigrams(spark):
    # The filler words and the insult are synthetic.
    vocabulary = [
        "".join(letters) for letters in product("bcdfghjklmnpqrstvw", repeat=3)
    ]
    filler_texts = [
        " ".join(random.Random(i).choices(vocabulary, k=105_000)) for i in range(10)
    ]
    benign_texts = [
        *filler_texts,
        "a soggy bread",
        "the soggy bread",
        "a raw turnip",
    ] * 3
    toxic_texts = ["a soggy turnip"] * 2
    labels = [
        (i, int(i >= len(benign_texts))) for i in range(len(benign_texts + toxic_texts))
    ]
    # Append the index to make each text unique, since identical texts are deduplicated into one example.
    docs_df = documents(
        spark, [(i, f"{text} {i}") for i, text in enumerate(benign_texts + toxic_texts)]
    )
    model = fit_toxicity_model(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    assert len(model.tables.bigrams) > 1_000_000
    toxic_row, benign_row = sorted(
        model.score(
            documents(spark, enumerate(["soggy turnip", "soggy bread"]))
        ).collect()
    )
    assert (
        toxic_row.toxic_log_likelihood > benign_row.toxic_log_likelihood
        and toxic_row.score >= 0.5
    )


def test_trains_on_all_labelled_documents(spark):
    # The words are synthetic. Each bigram occurs in exactly two documents and is retained only if both are counted.
    vocabulary = ["".join(letters) for letters in product("bcdfg", repeat=3)]
    texts = [
        f"{first} {second} {suffix}"
        for first, second, suffix in product(vocabulary, vocabulary, (1, 2))
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    assert (
        len(
            fit_toxicity_model(
                docs_df, docs_df.selectExpr("doc_id", "0 AS label")
            ).tables.bigrams
        )
        == len(texts) // 2
    )


def test_scores_match_when_bigrams_exceed_broadcast_limit(corpus, monkeypatch):
    model = fit_toxicity_model(*corpus)
    expected = collect_sorted_rows(model.score(corpus[0]))
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_BIGRAMS", 0)
    monkeypatch.setattr(toxicity, "MAX_PARTS", 2)
    monkeypatch.delattr(toxicity.ToxicityModel, "tables")
    assert collect_sorted_rows(model.score(corpus[0])) == [
        pytest.approx(row, abs=1e-4) for row in expected
    ]


def test_model_without_labels_predicts_non_toxic(spark):
    docs_df = documents(spark, [(1, "zarfle"), (2, None)])
    assert all(
        row.score < 0.5
        for row in fit_toxicity_model(docs_df, make_df(spark, [], LABELS_SCHEMA))
        .score(docs_df)
        .collect()
    )
