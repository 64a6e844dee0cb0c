"""Test the quality rules against pure-Python counts and the quality classifier on held-out texts."""

import base64
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewise.llm.quality_classifier import (
    FourierFeatures,
    document_statistics,
    fit_quality_model,
)
from lapsewise.llm.quality_rules import apply_quality_rules
from lapsewise.llm.text_counts import COUNT_COLUMNS, text_counts
from lapsewise.llm.words import TokenizedTexts
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, label int"


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_noise_text(n_words: int) -> str:
    rng = random.Random(n_words)
    return " ".join(
        base64.b85encode(rng.randbytes(12)).decode() for _ in range(n_words)
    )


@settings(deadline=None)
@given(st.lists(st.text("aaé#  \n\r\x0b\x1c\xa0", max_size=40), min_size=1, max_size=5))
def test_text_counts_match_reference_implementation(texts):
    encoded = [text.encode() for text in texts]
    assert list(
        zip(*text_counts(encoded, TokenizedTexts.split(encoded)).values())
    ) == list(map(plain_counts, texts))


def test_each_rule_reports_expected_rejection_reason(spark):
    template = [f"thesameverylongfieldnameagainandagain{i}" for i in range(300)]
    expected_reasons = {
        generate_text(1, 50): None,
        generate_text(2, 3000): None,
        generate_text(3, 49): "base rules",
        f"{generate_text(4, 30)} " * 2: "base rules",
        " ".join(template): "repetitive",
        generate_noise_text(200): "incompressible",
        f"{' '.join(template[:100])} {generate_noise_text(250)}": "uneven",
    }
    rows = [*enumerate(expected_reasons), *make_edge_case_rows()]
    result_df = apply_quality_rules(documents(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", *COUNT_COLUMNS) == sorted(
        ((row[0], *plain_counts(row[1])) for row in rows), key=repr
    )
    results_by_id = {row.doc_id: row for row in result_df.collect()}
    assert [results_by_id[i].reason for i in range(len(expected_reasons))] == list(
        expected_reasons.values()
    )
    assert all(row.kept == (row.reason is None) for row in results_by_id.values())
    assert (
        results_by_id[9001].base_failed
        and results_by_id[9002].ratio == 1
        and results_by_id[9005].kept
    )


def test_thresholds_adapt_to_corpus_prose(spark):
    # The junk is synthetic: prose with a run of symbols or table separators after every word.
    def generate_junk_text(seed: int, n_words: int) -> str:
        return generate_text(seed, n_words).replace(" ", ["### ", "|| "][seed % 2])

    clean_texts = [generate_text(i, 250 + 3 * i) for i in range(300)]
    clean_texts += [clean_texts[100]] * 200 + [
        generate_text(1, 60),
        generate_text(2, 20_000),
        generate_text(3, 500, "cc"),
    ]
    junk_texts = [generate_junk_text(1000 + i, 300 + 20 * i) for i in range(10)]
    result_df = apply_quality_rules(
        documents(spark, enumerate(clean_texts + junk_texts))
    )
    rejected = {
        row.doc_id: row.reason for row in result_df.filter("NOT kept").collect()
    }
    assert rejected == {
        len(clean_texts) + i: "repetitive" for i in range(len(junk_texts))
    }


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    z = FourierFeatures.draw(bandwidths, 20_000, 1).of(points)[:, :-1]
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert z @ z.T == pytest.approx(np.exp(-squared_distances / 2), abs=0.03)


def test_classifier_solves_ridge_regression_and_separates_held_out_texts(spark):
    # Good texts are neither very short nor very long, so the classes are not linearly separable by length.
    def make_example_text(i: int) -> str:
        good_text = generate_text(i, 80 + i % 40)
        return [
            good_text,
            good_text,
            good_text,
            generate_text(i, 12),
            generate_text(i, 900),
            good_text.upper().replace(" ", "!! "),
        ][i % 6]

    stats_df = document_statistics(
        documents(
            spark,
            [*((i, make_example_text(i)) for i in range(360)), *make_edge_case_rows()],
        )
    )
    labels = [(i, int(i % 6 < 3)) for i in range(240)]
    model = fit_quality_model(
        stats_df,
        make_df(
            spark, [*labels, labels[0], (300, None), (301, 7), (None, 1)], LABELS_SCHEMA
        ),
    )

    z = model.features.of(
        np.array(
            [
                row[1]
                for row in stats_df.filter("doc_id < 240").orderBy("doc_id").collect()
            ]
        )
    )
    residuals = np.array(labels)[:, 1] - z @ model.weights
    assert z.T @ residuals == pytest.approx(0.1 * model.weights, abs=1e-8)
    assert (np.diff(model.curve[1]) >= 0).all()

    scores = collect_sorted_rows(model.score(stats_df))
    assert len(scores) == 360 + len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        np.mean(
            [
                (score >= 0.7) == (i % 6 < 3)
                for i, score in scores
                if i in range(240, 360)
            ]
        )
        >= 0.97
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1)], 1.0)])
def test_too_few_labels_give_constant_score(spark, labels, score):
    stats_df = document_statistics(documents(spark, [(1, "a b"), (2, None)]))
    model = fit_quality_model(stats_df, make_df(spark, labels, LABELS_SCHEMA))
    assert collect_sorted_rows(model.score(stats_df)) == [(1, score), (2, score)]
