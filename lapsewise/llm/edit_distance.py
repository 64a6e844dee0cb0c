"""Exact edit distance threshold checks that use cheap bounds to avoid most quadratic comparisons."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    concat,
    concat_ws,
    contains,
    decode,
    encode,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from lapsewise.llm.documents import bind_once, common_prefix_length

CHUNK_CHARS = 32
ANCHOR_CHARS = 12
# Each anchor requires a search of the other text, so very long texts use larger chunks rather than more of them.
MAX_CHUNKS = 256
FRAGMENT_CHARS = 3
# Above this edit threshold nearly every fragment matches in its search window by chance, so the filter is skipped.
MAX_SEARCH_OFFSET = 400


def lines_within_edit_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether two lines of single-space-separated words have a Levenshtein distance of at most `max_edits`.

    Most dissimilar pairs are rejected by their missing fragment count. Of the rest, pairs with many missing fragments
    go straight to the full comparison, while those with few are likely to be accepted by the fast paths in
    `words_within_edit_distance`.
    """

    def check_distance(n_missing: Column) -> Column:
        word_check = bind_once(
            lambda left, right: words_within_edit_distance(left, right, max_edits),
            split(a, " "),
            split(b, " "),
        )
        full_check = call_function("levenshtein", a, b, max_edits) >= 0
        return (
            when(n_missing > max_edits, False)
            .when(3 * n_missing > max_edits, full_check)
            .otherwise(word_check)
        )

    return bind_once(
        check_distance,
        when(
            max_edits <= MAX_SEARCH_OFFSET, count_missing_fragments(a, b, max_edits)
        ).otherwise(0),
    )


def count_missing_fragments(a: Column, b: Column, max_edits: Column) -> Column:
    """Count fragments of the longer text that are absent from the shorter at every offset `max_edits` allows.

    Each missing fragment requires its own edit, so a count above `max_edits` implies a distance above it. Shifting
    a fragment costs edits both to reach the offset and to end at the other text's length, so the search window
    extends on each side by half the edits left after the length difference.
    """

    def count_missing(longer: Column, padded: Column) -> Column:
        def count_for_window(window_size: Column) -> Column:
            def is_missing(start: Column) -> Column:
                return ~contains(
                    substring(padded, start, window_size),
                    substring(longer, start, FRAGMENT_CHARS),
                )

            starts = sequence(
                lit(1), greatest(length(longer), lit(1)), lit(FRAGMENT_CHARS)
            )
            return size(F.filter(starts, is_missing))

        return transform(array(max_edits + FRAGMENT_CHARS), count_for_window)[0]

    length_diff = length(a) - length(b)
    longer, shorter = (
        _last_utf8_bytes(when(length_diff >= 0, x).otherwise(y))
        for x, y in ((a, b), (b, a))
    )
    padding = repeat(lit("\n"), shiftright(max_edits + F.abs(length_diff), 1)).cast(
        "binary"
    )
    # Use plain lambda variables, because `bind_once` would add an array lookup for every fragment.
    return zip_with(array(longer), array(concat(padding, shorter)), count_missing)[0]


def _last_utf8_bytes(text: Column) -> Column:
    """Keep the last UTF-8 byte of each character. Equal characters stay equal, and indexing takes constant time."""
    latin1_text = decode(text.cast("binary"), "ISO-8859-1")
    return encode(
        regexp_replace(latin1_text, r"[\x80-\xFF](?=[\x80-\xBF])", ""), "ISO-8859-1"
    )


def words_within_edit_distance(
    left: Column, right: Column, max_edits: Column
) -> Column:
    """Check whether two word arrays, each joined by spaces, have a Levenshtein distance of at most `max_edits`.

    Any alignment within the threshold is sufficient, so two cheap upper bounds are tried first: in-place word
    substitution and chunked edit distance. The remaining pairs fall back to the full comparison, which skips
    only their common prefix and suffix words.
    """
    word_costs = zip_with(
        left,
        right,
        lambda a, b: when(a == b, 0).otherwise(greatest(length(a), length(b)) + 1),
    )

    def compare(a: Column, b: Column) -> Column:
        full_check = call_function("levenshtein", a, b, max_edits) >= 0
        return when(
            chunked_edit_distance(a, b, max_edits) <= max_edits, True
        ).otherwise(full_check)

    def compare_trimmed(prefix_len: Column, suffix_len: Column) -> Column:
        capped_suffix_len = least(
            suffix_len, size(left) - prefix_len, size(right) - prefix_len
        )
        trimmed_arrays = (
            F.slice(words, prefix_len + 1, size(words) - prefix_len - capped_suffix_len)
            for words in (left, right)
        )
        return bind_once(
            compare, *(concat_ws(" ", trimmed, lit("")) for trimmed in trimmed_arrays)
        )

    affix_lengths = common_prefix_length(left, right), common_prefix_length(
        reverse(left), reverse(right)
    )
    substitution_cost = aggregate(word_costs, lit(0), lambda acc, cost: acc + cost)
    return when(substitution_cost <= max_edits, True).otherwise(
        bind_once(compare_trimmed, *affix_lengths)
    )


def chunked_edit_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Compute an upper bound on the edit distance by splitting at matching anchors and summing per-chunk distances.

    Return null if too few anchors match, or if any single chunk needs more than `max_edits` edits.
    """

    def match_anchor(position: Column) -> Column:
        def search(lookback: Column | int) -> Column:
            return F.position(
                substring(a, position, ANCHOR_CHARS),
                b,
                greatest(position - lookback, lit(1)),
            )

        def pick_nearest(first_match: Column) -> Column:
            # In repetitive text, a later occurrence may be closer to the anchor position.
            later_match = bind_once(
                lambda candidate: when(
                    candidate.between(first_match, 2 * position - first_match),
                    candidate,
                ),
                search(CHUNK_CHARS),
            )
            return coalesce(
                when(first_match.between(1, position - CHUNK_CHARS), later_match),
                first_match,
            )

        return struct(
            position.alias("a"), bind_once(pick_nearest, search(max_edits)).alias("b")
        )

    def split_chunks(text: Column, split_points: Column) -> Column:
        starts = concat(array(lit(1)), split_points)
        ends = concat(split_points, array(length(text) + 1))
        return zip_with(
            starts, ends, lambda start, end: substring(text, start, end - start)
        )

    def chunk_distance(left: Column, right: Column) -> Column:
        return when(left == right, 0).otherwise(
            call_function("levenshtein", left, right, max_edits)
        )

    step = greatest(lit(CHUNK_CHARS), ceil(length(a) / MAX_CHUNKS).cast("int"))
    positions = sequence(lit(1), greatest(length(a) - ANCHOR_CHARS, lit(1)), step)

    def sum_chunk_distances(matched_anchors: Column) -> Column:
        costs = zip_with(
            split_chunks(a, matched_anchors["a"]),
            split_chunks(b, sort_array(matched_anchors["b"])),
            chunk_distance,
        )
        total_cost = aggregate(
            costs, lit(0), lambda acc, cost: acc + when(cost >= 0, cost)
        )
        return when(3 * size(matched_anchors) > size(positions), total_cost)

    anchors = transform(positions, match_anchor)
    return bind_once(
        sum_chunk_distances,
        F.filter(
            anchors, lambda anchor: anchor["b"].between(1, anchor["a"] + max_edits)
        ),
    )
