"""Test forward-backward against brute-force enumeration, and the trained model on unseen and mixed-language texts."""

from itertools import pairwise, product

import numpy as np
import pytest

from lapsewise.llm.crf import forward_backward
from lapsewise.llm.language_id import fit_language_model
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text
from tests.support import collect_sorted_rows

LANGUAGES = list(SYLLABLES)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 4])
    scores = 3 * rng.normal(size=(3, lengths.sum()))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(positions)))
        weights = np.exp(
            [
                scores[path, positions].sum()
                + sum(transitions[p] for p in pairwise(path))
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, positions] += probability
            for pair in pairwise(path):
                transition_counts[pair] += probability
    actual = forward_backward(scores, lengths, transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 150, LANGUAGES[i % 3]), LANGUAGES[i % 3])
        for i in range(300)
    ]
    return fit_language_model(documents(spark, rows + make_edge_case_rows()))


def test_identifies_language_of_unseen_and_edge_case_texts(spark, model):
    rows = [
        (i, generate_text(i, 6, LANGUAGES[i % 3]).upper(), "wrong")
        for i in range(1000, 1090)
    ]
    predictions = model.identify(
        documents(spark, rows + make_edge_case_rows())
    ).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == 90 + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(by_id[i].lang_pred == LANGUAGES[i % 3] for i in range(1000, 1090))
    assert [by_id[i][1:] for i in range(9001, 9005)] == [("und", 0.0, [])] * 4
    assert (
        by_id[9005].lang_pred == by_id[None].lang_pred == "aa"
        and by_id[9005].spans[-1].end == 60_000
    )


def test_detects_language_switches_and_labels_unknown_words_from_context(spark, model):
    text = f"{generate_text(1, 10)} xq {generate_text(2, 9)} {generate_text(3, 15, 'bb')} xq {generate_text(4, 14, 'bb')} {generate_text(5, 10, 'cc')}"
    (row,) = model.identify(documents(spark, [(1, text)])).collect()
    assert list(map(tuple, row.spans)) == [
        (0, 20, "aa"),
        (20, 50, "bb"),
        (50, 60, "cc"),
    ]
    assert row.lang_pred == "bb" and row.score == pytest.approx(0.5, abs=0.03)


def test_drops_texts_without_dominant_language(spark, model):
    mixed_text = " ".join(generate_text(7, 20, lang) for lang in LANGUAGES)
    docs_df = documents(
        spark, [(1, generate_text(1, 30)), (2, mixed_text), (3, None), (4, "1 2")]
    )
    assert collect_sorted_rows(model.keep_identified(docs_df)) == collect_sorted_rows(
        docs_df.filter("doc_id = 1")
    )


def test_boilerplate_repeated_in_other_language_documents_is_not_mislabelled(spark):
    boilerplate = f"{generate_text(5000, 40)}\n" + "Kamo yoni. " * 100
    rows = [
        (
            i,
            f"{generate_text(i, 60, LANGUAGES[i % 3])}\n{boilerplate * (i % 3 > 0)}",
            LANGUAGES[i % 3],
        )
        for i in range(150)
    ]
    (row,) = (
        fit_language_model(documents(spark, rows))
        .identify(documents(spark, [(1, boilerplate)]))
        .collect()
    )
    assert row.lang_pred == "aa" and row.score > 0.9


def test_languages_with_identical_training_text_tie(spark):
    docs_df = documents(spark, [(1, "ka ki", "bb"), (2, "ka ki", "aa")])
    assert (
        collect_sorted_rows(
            fit_language_model(docs_df).identify(docs_df), "lang_pred", "score"
        )
        == [("aa", 0.5)] * 2
    )


@pytest.mark.parametrize("lang, expected", [(None, ("und", 0.0)), ("aa", ("aa", 1.0))])
def test_handles_zero_or_one_training_language(spark, lang, expected):
    docs_df = documents(spark, [(1, "ka ki", lang)])
    assert collect_sorted_rows(
        fit_language_model(docs_df).identify(docs_df), "lang_pred", "score"
    ) == [expected]
