"""Toxicity scoring with two interpolated Kneser-Ney bigram models, one for toxic and one for ordinary text.

The classes differ in only a few n-grams, so models trained on separate counts would mostly differ by sampling
noise in rare words. Both models therefore use shared counts. An n-gram's count is split between the classes in
the same proportion as its backoff (its words for a bigram, the whole corpus for a word), then shifted towards
the observed split according to the posterior probability that the n-gram is a toxicity marker. Rare words back
off to their stem, so that variants of an insult are recognised even if they were not seen in training.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from lapsewise.frames import lookup_side, summarize
from lapsewise.llm.batches import Fields, Texts, to_list_array, map_texts
from lapsewise.llm.documents import (
    binary_labels,
    require_document_columns,
    text_or_empty,
)
from lapsewise.llm.ordering import sample_examples
from lapsewise.llm.words import TokenizedTexts, word_hashes
from lapsewise.workspace import Store, scratch, short_lived_shuffles, stage

DISCOUNT = 0.75
STEM_LETTERS = 5
# A toxicity marker is assumed to be about this many times as frequent in toxic text.
MARKER_LIFT = 100
# Each text's mean log-likelihood ratio is scaled to this many words, regardless of its actual length.
PASSAGE_WORDS = 200
# Models with more bigrams are applied with a join instead of a broadcast. The scores are the same.
MAX_BROADCAST_BIGRAMS = 3_000_000
# Exploded bigrams are larger than the source text, so they are shuffled in sequential chunks.
MAX_PARTS = 6
MIN_PART_BYTES = 64 * 2**20

_CLASSES = ("ordinary", "toxic")
_INITIAL_MARKER_PRIOR = 0.01
_MARKER_ITERATIONS = 19
_WORD_BITS = 32
_WORD_MASK = 2**_WORD_BITS - 1

Numeric = np.ndarray | float | Column


class BigramModelTables(NamedTuple):
    """Lookup tables for both models. Matrix row 0 is ordinary and row 1 toxic; the last column is for unknown keys.

    P(word | context) = `direct`[bigram] + `backoff`[context] * `continuation`[word]. `words` also contains stems,
    which represent the words that are too rare to have their own entry.
    """

    words: np.ndarray
    continuation: np.ndarray
    backoff: np.ndarray
    bigrams: np.ndarray
    direct: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the prior log-odds that a labelled document is toxic.

    `vocabulary` holds the lookup tables without bigrams. `bigrams` stays in Spark and holds each bigram's `key`, its
    direct probability under both models, and its log-likelihood gain over the backoff alone.
    """

    vocabulary: BigramModelTables
    bigrams: DataFrame
    prior_log_odds: float

    @property
    def tables(self) -> BigramModelTables:
        """Collect the full lookup tables of both models to the driver."""
        bigram_table = self.bigrams.select("key", *_CLASSES).toArrow().sort_by("key")
        direct = np.pad(
            np.stack([bigram_table[name].to_numpy() for name in _CLASSES]),
            ((0, 0), (0, 1)),
        )
        return self.vocabulary._replace(
            bigrams=bigram_table["key"].to_numpy(), direct=direct
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `score` from 0 to 1, and mean log-likelihood per word under each model.

        Words are lower-cased and contain only letters. Texts without words, including null and empty ones, get
        the prior as their score and null log-likelihoods.
        """
        require_document_columns(docs)
        if self.bigrams.count() <= MAX_BROADCAST_BIGRAMS:
            likelihoods_df = docs.select(
                "doc_id", _log_likelihoods(docs, self.tables).alias("sums")
            )
        else:
            likelihoods_df = self._joined_likelihoods(docs)
        toxic, ordinary = (
            try_divide(f"sums.{name}", "sums.n_words") for name in ("toxic", "ordinary")
        )
        log_odds = self.prior_log_odds + PASSAGE_WORDS * coalesce(
            toxic - ordinary, lit(0.0)
        )
        return likelihoods_df.select(
            "doc_id",
            (1 / (1 + exp(-log_odds))).alias("score"),
            toxic.alias("toxic_log_likelihood"),
            ordinary.alias("ordinary_log_likelihood"),
        )

    def _joined_likelihoods(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `sums`: its backoff-only log-likelihoods plus the joined bigram gains."""
        backoff_sums = _log_likelihoods(docs, self.vocabulary, with_keys=True).alias(
            "sums"
        )
        totals = [
            (col(f"sums.{name}") + zeroifnull(name)).alias(name) for name in _CLASSES
        ]

        def sum_chunk(chunk_id: int) -> DataFrame:
            chunk_df = docs.where(
                pmod(xxhash64("doc_id", "text"), lit(MAX_PARTS)) == chunk_id
            )
            with short_lived_shuffles(docs.sparkSession), scratch(
                docs.sparkSession
            ) as temp_store:
                rows = temp_store(
                    chunk_df.select(
                        "doc_id",
                        backoff_sums,
                        monotonically_increasing_id().alias("row"),
                    )
                )
                matched_df = rows.select("row", explode("sums.keys").alias("key")).join(
                    self.bigrams, "key"
                )
                gains = matched_df.groupBy("row").agg(
                    *(F.sum(f"{name}_gain").alias(name) for name in _CLASSES)
                )
                sums = struct(col("sums.n_words").alias("n_words"), *totals).alias(
                    "sums"
                )
                return stage(rows.join(gains, "row", "left").select("doc_id", sums))

        return reduce(DataFrame.union, map(sum_chunk, range(MAX_PARTS)))


def _log_likelihoods(
    docs: DataFrame, model: BigramModelTables, with_keys: bool = False
) -> Column:
    """Return a struct of `n_words`, both log-likelihoods and, optionally, the `keys` of in-vocabulary word pairs."""
    broadcast = docs.sparkSession.sparkContext.broadcast(tuple(model))
    indexers = []

    def compute_likelihoods(texts: Texts) -> Fields:
        tables = BigramModelTables(*broadcast.value)
        words = TokenizedTexts.of_letters(texts)
        if not indexers:
            indexers.extend(
                pd.Index(keys).get_indexer for keys in (tables.words, tables.bigrams)
            )
        find_word, find_bigram = indexers
        exact_idx = find_word(_word_keys(words))
        stem_idx = find_word(_stem_keys(words))
        word = np.where(exact_idx >= 0, exact_idx, stem_idx)[words.ids]
        context = np.where(words.positions() > 0, np.roll(word, 1), -1)
        keys = _bigram_keys(context, word)
        bigram = find_bigram(keys)
        sums = {"n_words": words.per_text()} | {
            name: words.per_text(
                np.log(direct[bigram] + backoff[context] * continuation[word])
            ).astype(float)
            for name, direct, backoff, continuation in zip(
                _CLASSES, tables.direct, tables.backoff, tables.continuation
            )
        }
        if with_keys:
            is_known = (context >= 0) & (exact_idx >= 0)[words.ids]
            sums["keys"] = to_list_array(keys[is_known], words.per_text(is_known))
        return sums

    return map_texts(
        compute_likelihoods,
        "n_words bigint, ordinary double, toxic double"
        + ", keys array<bigint>" * with_keys,
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int | None = None,
    max_entries: int | None = None,
    seed: int = 42,
) -> ToxicityModel:
    """Fit the model on the full text of every document that has a `label` of 0 or 1 in `labels`.

    Each bigram is counted once per document, so repetitive texts carry no extra weight. The model keeps every
    stem, word and bigram with a count of at least two, so it grows with the training set; its words and stems are
    collected to the driver. To limit its size, sample `max_examples` documents per label, or keep only the
    `max_entries` most frequent stems, words and bigrams each; pruned counts go to the backoff. Other label values
    are ignored. Without any labels the two models are identical and no text is classified as toxic.
    """
    require_document_columns(docs)
    with short_lived_shuffles(docs.sparkSession), scratch(docs.sparkSession) as store:
        valid_labels = store(binary_labels(labels))
        n_labelled, n_toxic = valid_labels.agg(
            F.count("*"), count_if(col("label") == 1)
        ).first()
        with scratch(docs.sparkSession) as temp_store:
            if max_examples is None:
                examples = _get_training_examples(docs, valid_labels, temp_store)
            else:
                examples = sample_examples(docs, valid_labels, max_examples, seed)
            bigrams = _count_bigrams(examples, store)

        # For a word, `n` is the number of distinct contexts it follows; for a stem, its number of distinct words.
        continuation_aggs = [
            F.count("*").alias("n"),
            F.sum(col("toxic") / col("n")).alias("toxic"),
        ]
        by_context = bigrams.groupBy(shiftrightunsigned("key", _WORD_BITS).alias("key"))
        by_word = bigrams.groupBy(col("key").bitwiseAND(_WORD_MASK).alias("key"))
        contexts = by_context.agg(F.sum("n").alias("followed"))
        words = store(
            by_word.agg(*continuation_aggs, F.min("stem").alias("stem"))
            .join(contexts, "key", "left")
            .fillna(0)
        )
        stems = store(words.groupBy(col("stem").alias("key")).agg(*continuation_aggs))
        totals = [total or 0 for total in words.agg(F.sum("n"), F.sum("toxic")).first()]

        stems, words, bigrams = (
            _filter_most_frequent(counts, max_entries)
            for counts in (stems, words, bigrams.drop("stem"))
        )
        collected = (
            counts.toArrow().sort_by("key").to_pandas() for counts in (stems, words)
        )
        models = _fit_kneser_ney(*collected, bigrams, *totals, store)
    return ToxicityModel(
        *models, float(np.log((n_toxic + 0.5) / (n_labelled - n_toxic + 1)))
    )


def _get_training_examples(
    docs: DataFrame, labels: DataFrame, store: Store
) -> DataFrame:
    """Return distinct (`label`, `text`) pairs. For duplicate ids, use the text that sorts first."""
    with scratch(docs.sparkSession) as temp_store:
        texts = docs.select("doc_id", text_or_empty().alias("text")).join(
            lookup_side(labels, temp_store), "doc_id"
        )
        deduplicated_df = temp_store(
            texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        )
        return store(deduplicated_df.select("label", "text").distinct())


def _count_bigrams(examples: DataFrame, store: Store) -> DataFrame:
    """Return each bigram's `key`, document frequency `n`, `toxic` document count, and the `stem` of its last word."""
    total_bytes = summarize(examples, "sum(octet_length(text))")[0] or 1
    num_chunks = min(math.ceil(total_bytes / MIN_PART_BYTES), MAX_PARTS)
    distinct_bigrams = map_texts(
        _extract_distinct_bigrams, "bigrams array<struct<key: bigint, stem: bigint>>"
    )["bigrams"]

    def count_chunk(chunk_id: int) -> DataFrame:
        chunk_df = examples.select("label", inline(distinct_bigrams)).where(
            pmod(xxhash64("key"), lit(num_chunks)) == chunk_id
        )
        agg_exprs = (
            F.count("*").alias("n"),
            F.sum("label").alias("toxic"),
            F.min("stem").alias("stem"),
        )
        return store(chunk_df.groupBy("key").agg(*agg_exprs))

    return reduce(DataFrame.union, map(count_chunk, range(num_chunks)))


def _word_keys(words: TokenizedTexts) -> np.ndarray:
    return word_hashes(words.vocabulary) & _WORD_MASK


def _stem_keys(words: TokenizedTexts) -> np.ndarray:
    """Hash each stem to a negative key, so that it cannot collide with a word key."""
    return (
        word_hashes(pc.utf8_slice_codeunits(words.vocabulary, 0, STEM_LETTERS))
        | ~_WORD_MASK
    )


def _bigram_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return context << _WORD_BITS | word & _WORD_MASK


def _extract_distinct_bigrams(texts: Texts) -> Fields:
    words = TokenizedTexts.of_letters(texts)
    word = _word_keys(words)[words.ids]
    keys = _bigram_keys(np.where(words.positions() > 0, np.roll(word, 1), 0), word)
    is_first = ~pd.DataFrame({"row": words.rows, "key": keys}).duplicated().to_numpy()
    bigrams = pa.record_batch(
        {"key": keys[is_first], "stem": _stem_keys(words)[words.ids[is_first]]}
    )
    return {
        "bigrams": to_list_array(bigrams.to_struct_array(), words.per_text(is_first))
    }


def _filter_most_frequent(counts: DataFrame, limit: int | None) -> DataFrame:
    """Keep the most frequent rows with `n` >= 2, up to `limit` if given. Ties are kept or dropped together."""
    count_threshold = 1
    if limit is not None:
        histogram = np.array(
            sorted(counts.groupBy("n").count().collect(), reverse=True), np.int64
        ).reshape(-1, 2)
        count_threshold = histogram[np.cumsum(histogram[:, 1]) > limit, 0].max(
            initial=1
        )
    return counts.where(col("n") > int(count_threshold))


def _fit_kneser_ney(
    stems: pd.DataFrame,
    words: pd.DataFrame,
    bigrams: DataFrame,
    total: int,
    toxic: float,
    store: Store,
) -> tuple[BigramModelTables, DataFrame]:
    """Fit both models from the pruned counts. `total` and `toxic` are continuation counts from before pruning."""
    corpus_odds = (toxic + 0.5) / (total - toxic + 0.5)
    # Stems and the unknown word share the counts of pruned words, and back off entirely when used as contexts.
    stem_odds = np.append(_estimate_toxic_odds(stems, corpus_odds), corpus_odds)
    stem_sizes = np.append(stems["n"], 1)
    pruned_counts = (total - words["n"].sum()) * stem_sizes / stem_sizes.sum()
    stem_prior = ((stem_odds - corpus_odds) / (stem_odds + 1))[
        pd.Index(stems["key"]).get_indexer(words["stem"])
    ]
    word_odds = np.append(
        _estimate_toxic_odds(words, corpus_odds, stem_prior), stem_odds
    )
    discounted = np.append(words["n"] - DISCOUNT, pruned_counts)
    continuation = _split(discounted, word_odds) + _split(
        DISCOUNT, np.array([corpus_odds])
    )

    direct = _split_bigram_counts(
        bigrams, words["key"].to_numpy(), word_odds, corpus_odds, store
    )
    by_context = (
        direct.groupBy(shiftright("key", _WORD_BITS).alias("context"))
        .sum(*_CLASSES)
        .toArrow()
    )
    context, *sums = (column.to_numpy() for column in by_context.columns)
    direct_totals = np.stack(
        [np.bincount(context, class_sums, len(word_odds)) for class_sums in sums]
    )
    context_counts = np.pad(words["followed"], (0, len(stem_odds)))
    backoff = _split(context_counts - direct_totals.sum(axis=0) + DISCOUNT, word_odds)
    context_totals = backoff + direct_totals

    vocabulary = BigramModelTables(
        np.append(words["key"], stems["key"]),
        (continuation / continuation.sum(axis=1, keepdims=True)).astype(np.float32),
        (backoff / context_totals).astype(np.float32),
        np.empty(0, np.int64),
        np.zeros((2, 1), np.float32),
    )
    return vocabulary, _bigram_probabilities(direct, vocabulary, context_totals)


def _split_bigram_counts(
    counts: DataFrame,
    words: np.ndarray,
    word_odds: np.ndarray,
    corpus_odds: float,
    store: Store,
) -> DataFrame:
    """Split discounted counts by class for bigrams with both words in `words`, re-keyed by their indices there."""
    broadcast = counts.sparkSession.sparkContext.broadcast((words, word_odds))

    def index_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_word = pd.Index(broadcast.value[0]).get_indexer
        unigram_odds = broadcast.value[1]
        for batch in batches:
            key, n, toxic = (batch[name].to_numpy() for name in ("key", "n", "toxic"))
            context, word = (
                find_word(key >> shift & _WORD_MASK) for shift in (_WORD_BITS, 0)
            )
            odds = unigram_odds[context] * unigram_odds[word] / corpus_odds
            columns = dict(
                key=_bigram_keys(context, word),
                n=n,
                toxic=toxic,
                odds=odds,
                ratio=_marker_likelihood_ratio(n, toxic, odds),
            )
            yield pa.record_batch(columns).filter((context >= 0) & (word >= 0))

    bigrams = store(
        counts.mapInArrow(
            index_bigrams,
            "key bigint, n bigint, toxic bigint, odds double, ratio double",
        )
    )
    broadcast.unpersist()
    n = col("n")
    ratio = col("ratio")
    marker_prior = _INITIAL_MARKER_PRIOR
    for _ in range(_MARKER_ITERATIONS):
        expected_markers, n_bigrams = bigrams.agg(
            F.sum(_posterior(ratio, marker_prior)), F.count("*")
        ).first()
        marker_prior = ((expected_markers or 0) + 1) / (n_bigrams + 2)
    odds = _weighted_odds(n, col("toxic"), col("odds"), _posterior(ratio, marker_prior))
    discounted = bigrams.select("key", (n - DISCOUNT).alias("kept"), odds.alias("odds"))
    return discounted.selectExpr(
        "key", "kept / (1 + odds) AS ordinary", "kept * odds / (1 + odds) AS toxic"
    )


def _bigram_probabilities(
    class_counts: DataFrame, vocabulary: BigramModelTables, context_totals: np.ndarray
) -> DataFrame:
    """Normalise per-class bigram counts by `context_totals` and add the log-likelihood gains over the backoff."""
    broadcast = class_counts.sparkSession.sparkContext.broadcast(
        (context_totals, vocabulary.backoff, vocabulary.continuation)
    )
    schema = (
        {"key": "bigint"}
        | dict.fromkeys(_CLASSES, "float")
        | {f"{name}_gain": "double" for name in _CLASSES}
    )

    def normalize_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, backoff, continuation = broadcast.value
        for batch in batches:
            key, *counts = (column.to_numpy() for column in batch.columns)
            context = key >> _WORD_BITS
            word = key & _WORD_MASK
            direct = np.stack(counts) / totals[:, context]
            gains = np.log1p(direct / backoff[:, context] / continuation[:, word])
            yield pa.record_batch(
                [key, *direct.astype(np.float32), *gains], names=list(schema)
            )

    bigrams = stage(
        class_counts.mapInArrow(
            normalize_counts,
            ", ".join(f"{name} {dtype}" for name, dtype in schema.items()),
        )
    )
    broadcast.unpersist()
    return bigrams


def _split(counts: Numeric, toxic_odds: np.ndarray) -> np.ndarray:
    """Split shared counts into ordinary and toxic counts according to `toxic_odds`."""
    return np.stack([counts / (1 + toxic_odds), counts * toxic_odds / (1 + toxic_odds)])


def _estimate_toxic_odds(
    term_counts: pd.DataFrame, backoff_odds: Numeric, stem_prior: Numeric = 0.0
) -> np.ndarray:
    """Estimate the toxic-to-ordinary odds used to split each term's count.

    A term either follows its backoff distribution or is a toxicity marker. Its prior of being a marker is the
    overall share of markers, estimated by expectation maximisation, or `stem_prior` if that is higher. The observed
    split is weighted by the posterior.
    """
    n = term_counts["n"].to_numpy()
    toxic = term_counts["toxic"].to_numpy()
    ratio = _marker_likelihood_ratio(n, toxic, backoff_odds)
    marker_prior = _INITIAL_MARKER_PRIOR
    for _ in range(_MARKER_ITERATIONS):
        marker_prior = (
            _posterior(ratio, np.maximum(marker_prior, stem_prior)).sum() + 1
        ) / (len(n) + 2)
    return _weighted_odds(
        n, toxic, backoff_odds, _posterior(ratio, np.maximum(marker_prior, stem_prior))
    )


def _marker_likelihood_ratio(
    n: np.ndarray, toxic: np.ndarray, backoff_odds: Numeric
) -> np.ndarray:
    """Return the likelihood ratio of the counts under the marker hypothesis versus the backoff distribution."""
    log_ratio = toxic * np.log(MARKER_LIFT) - n * np.log(
        (1 + MARKER_LIFT * backoff_odds) / (1 + backoff_odds)
    )
    return np.exp(log_ratio.clip(-50, 50))


def _posterior(ratio: Numeric, prior: Numeric) -> Numeric:
    return prior * ratio / (prior * ratio + 1 - prior)


def _weighted_odds(
    n: Numeric, toxic: Numeric, backoff_odds: Numeric, marker_prob: Numeric
) -> Numeric:
    def class_share(count: Numeric, expected: Numeric) -> Numeric:
        return marker_prob * (count + expected) / (n + 1) + (1 - marker_prob) * expected

    return class_share(toxic, backoff_odds / (1 + backoff_odds)) / class_share(
        n - toxic, 1 / (1 + backoff_odds)
    )
