"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored per language from its affixes, its character n-grams and a lexicon, and learned transition
weights link adjacent words. Training needs only document-level labels: documents are split into spans, which are
shuffled into synthetic code-switched sequences. Shards of the examples are trained in parallel, and their weights
are averaged after every epoch (iterative parameter mixing; McDonald, Hall and Mann, 2010).
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    col,
    collect_list,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lapsewise.llm.batches import (
    CHUNK_SCHEMA,
    Fields,
    Texts,
    to_list_array,
    to_array_chunks,
    map_texts,
    sum_array_chunks,
    to_utf8_bytes,
)
from lapsewise.llm.crf import forward_backward
from lapsewise.llm.documents import require_document_columns
from lapsewise.llm.ordering import sample_examples
from lapsewise.llm.words import TokenizedTexts, word_hashes
from lapsewise.workspace import stage

UNDETERMINED = "und"
AFFIX_LENGTHS = (1, 2, 3)
NGRAM_LENGTHS = (1, 2, 3)
HASH_BITS = 16
# Longer texts are split into consecutive sequences that are labelled independently.
SEQUENCE_WORDS = 256
LEXICON_WORDS = 50_000
LEXICON_MIN_DOCUMENTS = 3
MEAN_SPAN_WORDS = 16
EXAMPLES_PER_SHARD = 250
STEPS_PER_EPOCH = 16
LEARNING_RATE = 0.3
SENTENCE_END_PATTERN = r"[.!?。！？\n]\s*"

_PREDICTION_SCHEMA = "label bigint, score double, spans array<struct<start: bigint, n_words: bigint, label: bigint>>"


class Lexicon(NamedTuple):
    """Sorted hashes of frequent words, and each word's distribution over the languages."""

    hashes: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    `weights` has one row per language: hashed feature weights, then lexicon weights, then outgoing transitions.
    """

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred`, its `score`, and the single-language `spans` for every row.

        Words are lower-cased runs of letters. The score is the expected fraction of words in the top language, with
        ties broken alphabetically. Each span has `start` and `end` word offsets and a `lang`. Null texts and texts
        without letters are labelled `und` with score 0, as are all texts if the model has no languages.
        """
        require_document_columns(docs)
        spans = transform(
            "found.spans",
            lambda span: struct(
                span["start"].alias("start"),
                (span["start"] + span["n_words"]).alias("end"),
                self._name(span["label"]).alias("lang"),
            ),
        )
        return docs.select("doc_id", self._labelled(docs).alias("found")).select(
            "doc_id",
            self._name(col("found.label")).alias("lang_pred"),
            "found.score",
            spans.alias("spans"),
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows where one known language covers at least `min_score` of the words, keeping all columns."""
        require_document_columns(docs)
        prediction = self._labelled(docs)
        return docs.filter(
            (prediction["label"] < len(self.languages))
            & (prediction["score"] >= min_score)
        )

    def _name(self, label: Column) -> Column:
        return lit([*self.languages, UNDETERMINED])[label]

    def _labelled(self, docs: DataFrame) -> Column:
        if not self.languages:
            return struct(lit(0), lit(0.0), array()).cast(
                f"struct<{_PREDICTION_SCHEMA}>"
            )
        broadcast = docs.sparkSession.sparkContext.broadcast(
            (self.weights, *self.lexicon)
        )
        return map_texts(
            lambda texts: _predict_languages(
                texts, broadcast.value[0], Lexicon(*broadcast.value[1:])
            ),
            _PREDICTION_SCHEMA,
        )


def fit_language_model(
    docs: DataFrame, max_examples: int = 1000, epochs: int = 2, seed: int = 42
) -> LanguageModel:
    """Train a model on the full text of up to `max_examples` randomly sampled documents per `lang`.

    Rows with a null language or id are ignored. Sentences are deduplicated, and those that appear under several
    languages, such as notices or quotations, are excluded from training.
    """
    require_document_columns(docs, "lang")
    labelled_docs = docs.filter(col("lang").isNotNull())
    labels = labelled_docs.select("doc_id", col("lang").cast("string").alias("label"))
    examples = sample_examples(labelled_docs, labels, max_examples, seed)
    example_counts = dict(sorted(examples.groupBy("label").count().collect()))
    languages = list(example_counts)
    weights = np.zeros((len(languages), 2**HASH_BITS + 2 * len(languages)), np.float32)
    if not languages:
        return LanguageModel(languages, Lexicon(np.empty(0), np.empty(0)), weights)

    indexed_examples = examples.withColumn(
        "label", array_position(lit(languages), col("label")) - 1
    )
    examples = stage(_deduplicate_sentences(indexed_examples))
    lexicon = _build_lexicon(examples, np.array(list(example_counts.values())))
    n_shards = math.ceil(sum(example_counts.values()) / EXAMPLES_PER_SHARD)
    sharded_examples = examples.select(
        (col("rank") % n_shards).alias("shard"),
        "label",
        "rank",
        to_utf8_bytes().alias("text"),
    )
    for epoch in range(epochs):
        weights = weights + (
            _sum_weight_updates(sharded_examples, weights, lexicon, (seed, epoch))
            / n_shards
        ).astype(np.float32)
    return LanguageModel(languages, lexicon, weights)


def _deduplicate_sentences(examples: DataFrame) -> DataFrame:
    """Keep the first occurrence of each sentence, dropping sentences that appear under more than one label."""
    sentences = examples.select(
        "label",
        "rank",
        posexplode(split("text", SENTENCE_END_PATTERN)).alias("place", "text"),
    )
    first_occurrences = sentences.groupBy("text").agg(
        F.min(struct("label", "rank", "place")).alias("first"),
        F.max("label").alias("last_label"),
    )
    single_label_sentence = when(
        col("first.label") == col("last_label"), struct("first.place", "text")
    )
    text = array_join(sort_array(collect_list(single_label_sentence))["text"], " ")
    return first_occurrences.groupBy("first.label", "first.rank").agg(
        text.alias("text")
    )


def _build_lexicon(examples: DataFrame, example_counts: np.ndarray) -> Lexicon:
    def hash_words(texts: Texts) -> Fields:
        words = TokenizedTexts.of_letters(texts)
        return {
            "words": to_list_array(
                word_hashes(words.vocabulary)[words.ids], words.per_text()
            )
        }

    word = explode(
        array_distinct(map_texts(hash_words, "words array<bigint>")["words"])
    ).alias("word")
    doc_freqs = stage(examples.select("label", word).groupBy("word", "label").count())
    totals = (
        doc_freqs.groupBy("word")
        .agg(F.sum("count").alias("total"))
        .filter(col("total") >= LEXICON_MIN_DOCUMENTS)
    )
    frequent_words = F.broadcast(
        totals.orderBy(desc("total"), "word").limit(LEXICON_WORDS)
    )
    word, label, count = (
        column.to_numpy()
        for column in doc_freqs.join(frequent_words, "word", "left_semi").toArrow()
    )
    unique_hashes, word_indices = np.unique(word, return_inverse=True)
    rates = np.zeros((len(example_counts), len(unique_hashes)), np.float32)
    rates[label, word_indices] = count / example_counts[label]
    return Lexicon(unique_hashes, rates / rates.sum(axis=0))


def _sum_weight_updates(
    sharded_examples: DataFrame,
    weights: np.ndarray,
    lexicon: Lexicon,
    seed: tuple[int, int],
) -> np.ndarray:
    broadcast = sharded_examples.sparkSession.sparkContext.broadcast(
        (weights, *lexicon)
    )

    def compute_shard_update(shard: pa.Table) -> pa.Table:
        initial_weights, *lexicon_arrays = broadcast.value
        shard = shard.sort_by([("label", "ascending"), ("rank", "ascending")])
        words = TokenizedTexts.of_letters(shard["text"].to_pylist())
        labels = shard["label"].to_numpy()[words.rows]
        rng = np.random.default_rng(seed)
        return pa.Table.from_batches(
            [
                to_array_chunks(
                    _run_adagrad_pass(
                        words, labels, initial_weights, Lexicon(*lexicon_arrays), rng
                    )
                    - initial_weights
                )
            ]
        )

    return sum_array_chunks(
        sharded_examples.groupBy("shard").applyInArrow(
            compute_shard_update, CHUNK_SCHEMA
        ),
        weights.shape,
    )


class _Features:
    """Features of the words in a vocabulary. Hashed feature `slots[i]` belongs to the word at index `owners[i]`."""

    def __init__(self, vocabulary: pa.Array, lexicon: Lexicon) -> None:
        lengths = pc.utf8_length(vocabulary).to_numpy()
        code_points = np.frombuffer(
            "".join(vocabulary.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
            np.uint32,
        )
        char_word_ids = np.repeat(np.arange(len(lengths)), lengths)
        ends = np.cumsum(lengths)
        ngram_hashes = np.zeros_like(code_points)
        feature_hashes = []
        feature_word_ids = []
        for n in range(1, max(*AFFIX_LENGTHS, *NGRAM_LENGTHS) + 1):
            last_chars = code_points[n - 1 :]
            ngram_hashes = (ngram_hashes[: len(last_chars)] + last_chars) * np.uint32(
                0x9E3779B1
            )
            if n in NGRAM_LENGTHS:
                within_word = np.flatnonzero(
                    char_word_ids[: len(last_chars)] == char_word_ids[n - 1 :]
                )
                feature_hashes = [*feature_hashes, ngram_hashes[within_word]]
                feature_word_ids = [*feature_word_ids, char_word_ids[within_word]]
            if n in AFFIX_LENGTHS:
                eligible_ids = np.flatnonzero(lengths >= n)
                prefixes = ngram_hashes[(ends - lengths)[eligible_ids]] + 1
                suffixes = ngram_hashes[ends[eligible_ids] - n] + 2
                feature_hashes = [*feature_hashes, prefixes, suffixes]
                feature_word_ids = [*feature_word_ids, eligible_ids, eligible_ids]
        self.slots = (
            np.concatenate(feature_hashes) * np.uint32(0x85EBCA6B) >> 32 - HASH_BITS
        ).astype(np.intp)
        self.owners = np.concatenate(feature_word_ids)
        # Normalise by length: long words have many features and would otherwise get overconfident scores.
        self.scale = 1 / np.sqrt(lengths + 1)

        hashes = word_hashes(vocabulary)
        lexicon_indices = np.searchsorted(lexicon.hashes, hashes)
        in_lexicon = np.append(lexicon.hashes, 0)[lexicon_indices] == hashes
        self.shares = np.zeros((len(lexicon.shares), len(hashes)))
        self.shares[:, in_lexicon] = lexicon.shares[:, lexicon_indices[in_lexicon]]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission score for each language and word."""
        hashed_scores = np.array(
            [
                np.bincount(self.owners, row[self.slots], len(self.scale))
                for row in weights
            ]
        )
        return (
            hashed_scores * self.scale
            + weights[:, 2**HASH_BITS : -len(weights)] @ self.shares
        )

    def gradient(self, score_gradient: np.ndarray) -> np.ndarray:
        """Backpropagate the gradient of the scores to the weights used by `scores`."""
        hashed_gradient = [
            np.bincount(self.slots, row[self.owners], 2**HASH_BITS)
            for row in score_gradient * self.scale
        ]
        return np.hstack([hashed_gradient, score_gradient @ self.shares.T])


def _run_lengths(is_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_start), append=len(is_start))


def _run_adagrad_pass(
    words: TokenizedTexts,
    labels: np.ndarray,
    weights: np.ndarray,
    lexicon: Lexicon,
    rng: np.random.Generator,
):
    """Run one AdaGrad pass over shuffled word spans, maximising the conditional log-likelihood."""
    span_ids = np.cumsum(
        (words.positions() == 0) | (rng.random(len(labels)) < 1 / MEAN_SPAN_WORDS)
    )
    order = np.argsort(rng.random(len(labels) + 1)[span_ids], kind="stable")
    n_labels = len(weights)
    squared_gradient_sum = np.full(weights.shape, 1e-2)
    for batch in np.array_split(order, STEPS_PER_EPOCH):
        vocabulary_ids, local_ids = np.unique(words.ids[batch], return_inverse=True)
        features, true_labels = (
            _Features(words.vocabulary.take(vocabulary_ids), lexicon),
            labels[batch],
        )
        is_sequence_start = np.arange(len(batch)) % SEQUENCE_WORDS == 0
        scores = features.scores(weights).take(local_ids, axis=1)
        marginals, expected_transitions = forward_backward(
            scores, _run_lengths(is_sequence_start), weights[:, -n_labels:]
        )
        score_gradient = np.array(
            [
                np.bincount(local_ids, (true_labels == label) - row)
                for label, row in enumerate(marginals)
            ]
        )
        observed_transitions = np.bincount(
            (np.roll(true_labels, 1) * n_labels + true_labels)[~is_sequence_start],
            minlength=n_labels**2,
        )
        gradient = np.hstack(
            [
                features.gradient(score_gradient),
                observed_transitions.reshape(expected_transitions.shape)
                - expected_transitions,
            ]
        )
        squared_gradient_sum += gradient**2
        weights = weights + LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return weights


def _predict_languages(texts: Texts, weights: np.ndarray, lexicon: Lexicon) -> Fields:
    words = TokenizedTexts.of_letters(texts)
    n_labels = len(weights)
    positions = words.positions()
    word_counts = words.per_text()
    scores = (
        _Features(words.vocabulary, lexicon).scores(weights).take(words.ids, axis=1)
    )
    marginals, _ = forward_backward(
        scores, _run_lengths(positions % SEQUENCE_WORDS == 0), weights[:, -n_labels:]
    )

    language_shares = np.array([words.per_text(row) for row in marginals]) / np.maximum(
        word_counts, 1
    )
    word_labels = marginals.argmax(axis=0)
    is_span_start = (positions == 0) | (word_labels != np.roll(word_labels, 1))
    spans = pa.record_batch(
        {
            "start": positions[is_span_start],
            "n_words": _run_lengths(is_span_start),
            "label": word_labels[is_span_start],
        }
    )
    return {
        "label": np.where(word_counts > 0, language_shares.argmax(axis=0), n_labels),
        "score": language_shares.max(axis=0).clip(0, 1),
        "spans": to_list_array(spans.to_struct_array(), words.per_text(is_span_start)),
    }
