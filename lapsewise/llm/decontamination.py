"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of words is fingerprinted by its k-gram with the minimum hash. Identical windows select the same
k-gram, so joining document and benchmark fingerprints finds every shared window. Each fingerprint stores enough
context words to cover any window that contains it, and a match is extended through that context word by word.
Words are compared as strings, so hash collisions cause neither false positives nor false negatives.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from lapsewise.llm.batches import Fields, Texts, to_list_array, map_texts
from lapsewise.llm.documents import (
    common_prefix_length,
    document_key,
    require_document_columns,
    exclude_documents,
)
from lapsewise.llm.words import ALPHANUMERIC_TRANSLATION, TokenizedTexts, word_hashes
from lapsewise.schemas import require_columns
from lapsewise.workspace import stage

WINDOW_WORDS = 13
NGRAM_WORDS = 8
MIN_HIT_PERCENT = 5
# Maximum number of 64-bit cells in the benchmark Bloom filter. Saturation only lets more candidates into the join.
MAX_FILTER_CELLS = 2**21

_BLOOM_HASH_SHIFTS = (24, 30, 36)
_HASH_MULTIPLIER = np.int64(0x5851F42D4C957F2D)
_WINNOWING_SCHEMA = (
    "n_words bigint, fingerprints array<struct<hash: bigint, window: bigint, position: bigint,"
    " before: array<string>, gram: array<string>, after: array<string>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans`, `item_ids` and a `contaminated` flag for every row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    `window_words` consecutive words of a `benchmark` row (`item_id`, `text`), or the whole row if it is shorter.
    A document word is a hit if it lies in a matching window; `spans` are the runs of hits, as half-open ranges
    [`start`, `end`). A document is contaminated if it has any hits and they make up at least `min_hit_percent`
    of its words. `gram_words` only affects performance.

    Null and empty texts have no words and match nothing. `item_ids` are distinct and sorted as strings; benchmark
    rows with the same id count as one item, and a null id is reported as the empty string.
    """
    contamination_df = _compute_contamination(
        docs, benchmark, window_words, gram_words, min_hit_percent
    )
    return contamination_df.select(
        "document.doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    contamination_df = _compute_contamination(
        docs, benchmark, window_words, gram_words, min_hit_percent
    )
    return exclude_documents(docs, contamination_df.filter("contaminated"))


def _compute_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    gram_words: int,
    min_hit_percent: float,
) -> DataFrame:
    require_document_columns(docs)
    require_columns(benchmark, ["item_id", "text"])
    if min(window_words, gram_words) < 1:
        raise ValueError("Windows and k-grams need at least one word.")
    item_fingerprints = _benchmark_fingerprints(benchmark, window_words, gram_words)
    doc_fingerprints = stage(
        _document_fingerprints(docs, item_fingerprints, gram_words)
    )
    hits_df = _merge_overlapping_spans(
        _find_matching_spans(
            doc_fingerprints.select("document", inline("fingerprints")),
            item_fingerprints,
        )
    )
    n_hit = coalesce("n_hit", lit(0)).cast("long")
    return doc_fingerprints.join(hits_df, "document", "left").select(
        "document",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def _benchmark_fingerprints(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    def fingerprint_batch(texts: Texts) -> Fields:
        words = TokenizedTexts.split(texts, ALPHANUMERIC_TRANSLATION)
        hashes = word_hashes(words.vocabulary)[words.ids]
        window_sizes = np.minimum(words.per_text(), window_words)
        selected = []
        for window in np.unique(window_sizes[window_sizes > 0]):
            candidates = winnow(words, hashes, window, gram_words)
            selected.append(
                candidates[:, window_sizes[words.rows[candidates[0]]] == window]
            )
        return _add_context_words(words, selected, gram_words)

    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    item_fingerprints = benchmark.select(
        item_id, inline(map_texts(fingerprint_batch, _WINNOWING_SCHEMA)["fingerprints"])
    )
    return stage(item_fingerprints.drop("position").distinct())


def _document_fingerprints(
    docs: DataFrame, item_fingerprints: DataFrame, gram_words: int
) -> DataFrame:
    """Winnow every text at each benchmark window size, keeping the fingerprints that pass the Bloom filter."""
    n_fingerprints, window_sizes = item_fingerprints.agg(
        count("*"), collect_set("window")
    ).first()
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints, n_fingerprints)
    )

    def fingerprint_batch(texts: Texts) -> Fields:
        words = TokenizedTexts.split(texts, ALPHANUMERIC_TRANSLATION)
        bloom_filter = bloom_broadcast.value
        hashes = word_hashes(words.vocabulary)[words.ids]
        selected = []
        for window in window_sizes:
            candidates = winnow(words, hashes, window, gram_words)
            cells = bloom_filter[candidates[1] & (len(bloom_filter) - 1)]
            bits = [
                cells >> (candidates[1] >> shift & 63) & 1
                for shift in _BLOOM_HASH_SHIFTS
            ]
            selected.append(candidates[:, np.all(bits, axis=0)])
        return _add_context_words(words, selected, gram_words)

    return docs.select(
        document_key(), map_texts(fingerprint_batch, _WINNOWING_SCHEMA).alias("found")
    ).select("document", "found.*")


def _build_bloom_filter(
    item_fingerprints: DataFrame, n_fingerprints: int
) -> np.ndarray:
    cells = np.zeros(min(4 << n_fingerprints.bit_length(), MAX_FILTER_CELLS), np.int64)
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    cell_masks = (
        item_fingerprints.groupBy(col("hash").bitwiseAND(len(cells) - 1))
        .agg(bit_or(expr(bitmask_expr)))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells


def winnow(
    words: TokenizedTexts, hashes: np.ndarray, window: int, gram_words: int
) -> np.ndarray:
    """Select each window's rightmost minimum-hash k-gram. Return three rows: start index, hash and `window`."""
    gram_size = min(gram_words, window)
    window_starts = words.window_starts(window)
    if not len(window_starts):
        return np.empty((3, 0), np.int64)
    gram_hashes = np.full(len(hashes) - gram_size + 1, window, np.int64)
    for offset in range(gram_size):
        gram_hashes = (gram_hashes ^ gram_hashes >> 29) * _HASH_MULTIPLIER + hashes[
            offset : offset + len(gram_hashes)
        ]
    min_hashes = gram_hashes[: len(hashes) - window + 1]
    min_offsets = 0
    for offset in range(window - gram_size + 1):
        candidates = gram_hashes[offset : offset + len(min_hashes)]
        min_offsets = np.where(candidates <= min_hashes, offset, min_offsets)
        min_hashes = np.minimum(min_hashes, candidates)
    gram_starts = np.flatnonzero(
        np.bincount(window_starts + min_offsets[window_starts])
    )
    return np.stack(
        [gram_starts, gram_hashes[gram_starts], np.full(len(gram_starts), window)]
    )


def _add_context_words(
    words: TokenizedTexts, selected: Sequence[np.ndarray], gram_words: int
) -> Fields:
    """Return each text's selected k-grams with the context words `before` (nearest first) and `after` them."""
    fingerprints = np.hstack([np.empty((3, 0), np.int64), *selected])
    gram_starts, hashes, window = fingerprints[:, np.argsort(fingerprints[0])]
    word_counts = words.per_text()
    rows = words.rows[gram_starts]
    gram_size = np.minimum(window, gram_words)
    position = gram_starts - (np.cumsum(word_counts) - word_counts)[rows]

    def slice_words(start: np.ndarray, length: np.ndarray, step: int) -> pa.ListArray:
        offset = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        return to_list_array(
            words.vocabulary.take(words.ids[np.repeat(start, length) + step * offset]),
            length,
        )

    fields = {
        "hash": hashes,
        "window": window,
        "position": position,
        "before": slice_words(
            gram_starts - 1, np.minimum(window - gram_size, position), -1
        ),
        "gram": slice_words(gram_starts, gram_size, 1),
        "after": slice_words(
            gram_starts + gram_size,
            np.minimum(window, word_counts[rows] - position) - gram_size,
            1,
        ),
    }
    fingerprint_counts = np.bincount(rows, minlength=words.n_texts)
    return {
        "n_words": word_counts,
        "fingerprints": to_list_array(
            pa.record_batch(fields).to_struct_array(), fingerprint_counts
        ),
    }


def _find_matching_spans(
    fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Join on equal k-grams, extend each match in both directions, and keep spans that cover a full window."""
    items_df = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    start = col("position") - common_prefix_length(col("before"), col("item_before"))
    end = (
        col("position")
        + size("gram")
        + common_prefix_length(col("after"), col("item_after"))
    )
    matches_df = fingerprints.join(items_df, ["hash", "window", "gram"]).filter(
        end - start >= col("window")
    )
    return matches_df.select(
        "document",
        "item_id",
        struct(start.alias("start"), end.alias("end")).alias("span"),
    )


def _merge_overlapping_spans(matches_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping spans. The number of distinct spans is at most linear in its word count."""
    hit_positions = flatten(
        transform(
            collect_set("span"), lambda span: sequence(span["start"], span["end"] - 1)
        )
    )
    hits_df = matches_df.groupBy("document").agg(
        sort_array(array_distinct(hit_positions)).alias("hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )

    def find_boundaries(step: int) -> Column:
        return F.filter(
            "hit", lambda position, i: ~get("hit", i + step).eqNullSafe(position + step)
        )

    spans = zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
    return hits_df.select(
        "document", size("hit").alias("n_hit"), spans.alias("spans"), "item_ids"
    )
