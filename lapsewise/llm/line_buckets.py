"""Blocking keys that put similar lines in the same bucket, avoiding an all-pairs comparison.

Two lines are guaranteed to share a bucket if both have at least four words and one word is replaced, added or split,
or if they meet the similarity threshold, have at most 14 characters and are at most two edits apart. Other lines are
bucketed by MinHash LSH over n-grams, whose collision probability falls as edits become more numerous and scattered.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    concat,
    expr,
    flatten,
    greatest,
    left,
    lit,
    sequence,
    shiftright,
    sort_array,
    split,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

NUM_BANDS = 32
SHORT_LINE_LENGTH = 64
# Maps a line length range to (bytes per n-gram, n-grams per band). Unrelated long lines have many n-grams
# in common, while an edit leaves few long n-grams of a short line intact.
BAND_PARAMS_BY_LENGTH = {
    (0, SHORT_LINE_LENGTH): (4, 5),
    (0, 320): (8, 3),
    (320, math.inf): (8, 4),
}
# The maximum line length at which a similarity threshold of 0.8 allows at most two edits.
TINY_LINE_LENGTH = 14


def with_buckets(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Add a `buckets` array of blocking keys computed from `words`, a string of words joined by single spaces."""
    line, length = col("words"), col("length")
    ring_columns, derived_columns, bands = {}, {}, []
    for (min_length, max_length), (
        ngram_bytes,
        band_size,
    ) in BAND_PARAMS_BY_LENGTH.items():
        ring_col, wrapped_col, bounds_col = (
            f"{name}_{ngram_bytes}" for name in ("ring", "wrapped", "cut")
        )
        # Ranges with the same n-gram size share the last one's hash ring, as it has the longest lines and bands.
        ring_columns[ring_col] = when(
            length <= max_length, _sorted_ngram_hashes(line, ngram_bytes)
        )
        derived_columns |= {
            wrapped_col: concat(ring_col, F.slice(ring_col, 1, band_size)),
            bounds_col: _insert_range_bounds(ring_col, NUM_BANDS),
        }
        # Extend each range to include shorter lines that could still match the lines within it.
        in_range = length.between(math.floor(min_length * min_similarity), max_length)
        bands += [
            when(
                in_range & (F.size(ring_col) > band_size),
                _minhash_bands(wrapped_col, bounds_col, band_size),
            ).otherwise(array())
        ]
    # On their own, the bands would be code-generated as a single method too large for the JVM to compile.
    buckets = array_distinct(
        concat(
            _half_line_keys(split(line, " ")),
            _deletion_keys(line, length, min_similarity),
            *bands,
        )
    )
    hashed_lines = (
        lines.withColumn("length", F.length(line))
        .withColumns(ring_columns)
        .withColumns(derived_columns)
    )
    return hashed_lines.select(*lines.columns, buckets.alias("buckets"))


def split_buckets(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Replace `buckets` with one array column per name, splitting the keys into equal-width hash ranges."""
    bound_positions = [
        array_position("buckets", bound).cast("int")
        for bound in _range_lower_bounds(len(column_names))
    ]
    intervals = pairwise([*bound_positions, F.size("buckets") + 1])
    range_columns = {
        name: F.slice("buckets", start + 1, end - start - 1)
        for name, (start, end) in zip(column_names, intervals)
    }
    return (
        lines.withColumn("buckets", _insert_range_bounds("buckets", len(column_names)))
        .withColumns(range_columns)
        .drop("buckets")
    )


def _range_lower_bounds(n_ranges: int) -> list[int]:
    return [2**64 * i // n_ranges - 2**63 for i in range(n_ranges)]


def _insert_range_bounds(hashes_col: str, n_ranges: int) -> Column:
    """Return a sorted array of the hashes and the lower bounds of `n_ranges` equal-width hash ranges."""
    return sort_array(
        concat(hashes_col, array(*map(lit, _range_lower_bounds(n_ranges))))
    )


def _half_line_keys(words: Column) -> Column:
    """Hash the first and last half of a line, since a single word edit leaves one of them intact.

    Keys are also emitted for the half size of a line that is one word shorter.
    """
    n_words = F.size(words)

    def prefix_suffix_keys(size: Column, condition: Column) -> Column:
        keys = array(
            xxhash64(F.slice(words, 1, size)),
            xxhash64(F.slice(words, -size, size), lit(True)),
        )
        return when(condition, keys).otherwise(array())

    half = shiftright(n_words, 1)
    return concat(
        prefix_suffix_keys(half, half >= 2),
        prefix_suffix_keys(half - 1, (half > 2) & (n_words % 2 == 0)),
    )


def _deletion_keys(line: Column, length: Column, min_similarity: float) -> Column:
    """Hash a line's deletion variants: lines k edits apart are equal after at most k character deletions each."""

    def deletion_variants(text: Column) -> Column:
        positions = sequence(lit(0), F.length(text))
        return transform(
            positions, lambda i: concat(left(text, i), substr(text, i + 2))
        )

    max_edits = F.round(length * (1 - min_similarity), 6)
    variants = (
        when(max_edits < 1, array(line))
        .when(
            (max_edits >= 2) & (length <= TINY_LINE_LENGTH),
            flatten(transform(deletion_variants(line), deletion_variants)),
        )
        .when(
            (length <= SHORT_LINE_LENGTH) & (F.size(split(line, " ")) <= 4),
            deletion_variants(line),
        )
        .otherwise(array())
    )
    return transform(variants, lambda variant: xxhash64(variant, lit(False)))


def _sorted_ngram_hashes(line: Column, ngram_bytes: int) -> Column:
    """Return the sorted, distinct hashes of a line's n-grams."""

    def hash_ngrams(text: Column) -> Column:
        starts = sequence(lit(1), greatest(F.length(text) - ngram_bytes + 1, lit(1)))
        return transform(
            starts, lambda start: xxhash64(substring(text, start, ngram_bytes))
        )

    padding = lit(" " * (ngram_bytes // 2 - 1))
    # Bind the bytes to a lambda variable, because a binary column would be copied in full for every n-gram.
    hashes = transform(
        array(concat(padding, line, padding).cast("binary")), hash_ngrams
    )[0]
    return sort_array(array_distinct(hashes))


def _minhash_bands(wrapped_col: str, bounds_col: str, band_size: int) -> Column:
    """Compute one-permutation MinHash bands by splitting the ring of sorted n-gram hashes into equal ranges.

    A band is the `band_size` hashes after a range bound. Lines with Jaccard similarity J match on a band with
    probability about J ** `band_size`. `wrapped_col` holds the ring with its first hashes appended for wraparound,
    and `bounds_col` holds the ring with the range bounds inserted.
    """
    starts = (
        f"int(array_position({bounds_col}, {bound}L)) - {band_index}"
        for band_index, bound in enumerate(_range_lower_bounds(NUM_BANDS))
    )
    return array(
        *(
            expr(f"xxhash64(slice({wrapped_col}, {start}, {band_size}))")
            for start in starts
        )
    )
