"""Exact and fuzzy line deduplication across a corpus, using only built-in Spark functions.

Lines are shuffled as hashes. A line's text is fetched only if it shares a bucket with another line.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lapsewise.frames import lookup_side, summarize
from lapsewise.llm.components import label_connected_components
from lapsewise.llm.documents import (
    KEY_FIELDS,
    bind_once,
    document_key,
    require_document_columns,
)
from lapsewise.llm.edit_distance import lines_within_edit_distance
from lapsewise.llm.line_buckets import split_buckets, with_buckets
from lapsewise.workspace import Store, scratch, short_lived_shuffles, stage

# A line's bucket keys are larger than its text, so they are shuffled in sequential parts.
MAX_PARTS = 12
MIN_PART_KEYS = 4_000_000

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Possessive quantifiers prevent a stack overflow on long lines.
_PHRASE_PATTERN = f"{_WORD_PATTERN}+(?: {_WORD_PATTERN}+)*+"
# Two hashes, 128 bits in total, identify the text of a normalised line.
_LINE_KEY_COLUMNS = ["fingerprint", "digest"]
# Keys are stored in one column per hash range, so column pruning lets each part read only its own keys.
_BUCKET_RANGE_COLUMNS = [f"buckets_{i}" for i in range(MAX_PARTS)]
# Hashes rarely repeat within a file, so dictionary encoding is wasted work.
_PLAIN_ENCODING_OPTIONS = {"parquet.enable.dictionary": "false"}


def dedup_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Remove duplicate lines from `text` and add `n_lines` and `n_removed_lines`, keeping all rows and columns.

    Each line is normalised to its lower-cased runs of letters and digits. Two lines match if they share a bucket
    and their edit similarity, 1 - Levenshtein distance / longer length, is at least `min_similarity`. See
    `line_buckets` for which lines are guaranteed to share a bucket and which are only likely to.

    Each connected component keeps its first occurrence verbatim, ordered by id (nulls last) and line number. Lines
    without a letter or digit are always kept. A null text stays null and has no lines, and a text with every line
    removed becomes empty. Rows with the same id and text count as one document and get the same result.
    """
    require_document_columns(docs)
    if not 0 <= min_similarity <= 1:
        raise ValueError(f"The similarity must be from 0 to 1, not {min_similarity}.")
    with short_lived_shuffles(docs.sparkSession), scratch(docs.sparkSession) as store:
        removals = lookup_side(
            _find_lines_to_remove(docs, min_similarity, store), stage
        )
    return _remove_lines(docs, removals)


def _find_lines_to_remove(
    docs: DataFrame, min_similarity: float, store: Store
) -> DataFrame:
    """Return the `removed` line numbers for each `document` that has lines to remove."""
    with scratch(docs.sparkSession, **_PLAIN_ENCODING_OPTIONS) as temp_store:
        bucketed = temp_store(_extract_line_occurrences(docs, min_similarity))
        shared_buckets = _find_shared_buckets(bucketed, store)
        occurrences = store(bucketed.drop(*_BUCKET_RANGE_COLUMNS))
    distinct_lines = store(
        occurrences.groupBy(*_LINE_KEY_COLUMNS).agg(
            F.min("place").alias("first"), count("*").alias("copies")
        )
    )
    with scratch(docs.sparkSession) as temp_store:
        clustered = store(
            _cluster_similar_lines(
                docs, distinct_lines, shared_buckets, min_similarity, temp_store
            )
        )
    cluster_representatives = lookup_side(
        clustered.groupBy("label").agg(F.min("first").alias("first")), store
    )
    canonical_occurrences = (
        clustered.select(*_LINE_KEY_COLUMNS, "label")
        .join(cluster_representatives, "label")
        .select(*_LINE_KEY_COLUMNS, "first")
        .union(distinct_lines.filter("copies > 1").select(*_LINE_KEY_COLUMNS, "first"))
        .groupBy(*_LINE_KEY_COLUMNS)
        .agg(F.min("first").alias("first"))
    )
    duplicates = (
        occurrences.join(lookup_side(canonical_occurrences, store), _LINE_KEY_COLUMNS)
        .filter("place != first")
        .select("place.*")
    )
    return duplicates.groupBy("document").agg(
        collect_set("line_number").alias("removed")
    )


def _normalised_words(line: Column) -> Column:
    """Return the lower-cased `words` joined by single spaces. Already single-spaced runs are matched as one phrase."""
    return concat_ws(
        " ", regexp_extract_all(lower(line), lit(_PHRASE_PATTERN), 0)
    ).alias("words")


def _extract_line_occurrences(docs: DataFrame, min_similarity: float) -> DataFrame:
    """Return the location (`place`), both hashes and the per-range bucket keys of every line that contains a word."""
    location_columns = [*KEY_FIELDS, "line_number"]
    normalised_lines = (
        docs.select(document_key(), "text")
        .select(
            "document.*", posexplode(split("text", "\n")).alias("line_number", "line")
        )
        .filter(col("line").rlike(_WORD_PATTERN))
        .select(*location_columns, _normalised_words(col("line")))
        .withColumns(
            {"fingerprint": xxhash64(lit(0), "words"), "digest": xxhash64("words")}
        )
    )
    location = struct(struct(*KEY_FIELDS).alias("document"), "line_number").alias(
        "place"
    )
    return split_buckets(
        with_buckets(normalised_lines, min_similarity).select(
            location, *_LINE_KEY_COLUMNS, "buckets"
        ),
        _BUCKET_RANGE_COLUMNS,
    )


def _find_shared_buckets(occurrences: DataFrame, store: Store) -> DataFrame:
    """Return the (`bucket`, `fingerprint`) pairs of every bucket that contains more than one distinct line."""
    n_keys = (
        summarize(
            occurrences,
            f"sum({' + '.join(f'size({name})' for name in _BUCKET_RANGE_COLUMNS)})",
        )[0]
        or 1
    )
    n_parts = min(math.ceil(n_keys / MIN_PART_KEYS), MAX_PARTS)

    def find_shared_in_part(part: int) -> DataFrame:
        part_keys = occurrences.select(
            explode(concat(*_BUCKET_RANGE_COLUMNS[part::n_parts])).alias("bucket"),
            "fingerprint",
        )
        flagged_buckets = part_keys.groupBy("bucket").agg(
            (F.min("fingerprint") != F.max("fingerprint")).alias("shared")
        )
        with scratch(occurrences.sparkSession) as temp_store:
            shared_buckets = lookup_side(
                flagged_buckets.filter("shared").select("bucket"), temp_store
            )
            return store(
                part_keys.join(shared_buckets, "bucket", "left_semi").distinct()
            )

    return reduce(DataFrame.union, map(find_shared_in_part, range(n_parts)))


def _cluster_similar_lines(
    docs: DataFrame,
    distinct_lines: DataFrame,
    shared_buckets: DataFrame,
    min_similarity: float,
    store: Store,
) -> DataFrame:
    """Return the distinct lines that share a bucket, each with the `label` of its connected component.

    The first pass compares each line with the representative of each of its buckets, which merges large clusters of
    near-duplicates in a linear number of comparisons. The second compares all bucket members still in different
    components.
    """
    candidate_fingerprints = lookup_side(
        shared_buckets.select("fingerprint").distinct(), store
    )
    lines = store(
        _with_normalised_words(
            docs,
            distinct_lines.join(candidate_fingerprints, "fingerprint", "left_semi"),
            store,
        )
    )
    node_lookup = lookup_side(
        lines.select("fingerprint", "node", length("words").alias("length")), store
    )
    members = store(
        shared_buckets.join(node_lookup, "fingerprint").select(
            "bucket", "node", "length"
        )
    )
    length_filter = F.abs(col("length_a") - col("length_b")) <= _max_edit_distance(
        min_similarity
    )

    representatives = members.groupBy("bucket").agg(
        F.min("node").alias("b"),
        min_by("length", "node").alias("length_b"),
        (count("*") > 2).alias("several"),
    )
    paired_members = members.toDF("bucket", "a", "length_a").join(
        lookup_side(representatives, store), "bucket"
    )
    candidate_pairs = store(paired_members.filter("a != b"))
    edges = _filter_similar_pairs(
        candidate_pairs.filter(length_filter).select("a", "b").distinct(),
        lines,
        min_similarity,
    )
    nodes = store(
        label_connected_components(
            lines.drop("words").withColumn("label", col("node")), edges
        )
    )

    labels = lookup_side(nodes.selectExpr("node AS a", "label AS label_a"), store)
    labelled_members = store(
        candidate_pairs.filter("several")
        .join(labels, "a")
        .select("bucket", "label_a", "a", "length_a")
    )
    cross_component_pairs = (
        labelled_members.join(
            labelled_members.selectExpr("bucket", "label_a AS label_b").distinct(),
            "bucket",
        )
        .filter("label_a < label_b")
        .join(
            labelled_members.toDF("bucket", "label_b", "b", "length_b"),
            ["bucket", "label_b"],
        )
        .filter(length_filter)
        .select("a", "b", "label_a", "label_b")
        .distinct()
    )
    edges = _filter_similar_pairs(
        cross_component_pairs, lines, min_similarity
    ).selectExpr("label_a AS a", "label_b AS b")
    return label_connected_components(nodes, edges)


def _max_edit_distance(min_similarity: float) -> Column:
    return floor(
        F.round(greatest("length_a", "length_b") * (1 - min_similarity), 6)
    ).cast("int")


def _with_normalised_words(
    docs: DataFrame, distinct_lines: DataFrame, store: Store
) -> DataFrame:
    """Add each distinct line's normalised `words`, read from its first occurrence, and a unique `node` id."""
    lines_by_document = distinct_lines.groupBy("first.document").agg(
        collect_list(struct(*_LINE_KEY_COLUMNS, "first")).alias("wanted")
    )
    normalised_lines = (
        docs.select(document_key(), "text")
        .join(lookup_side(lines_by_document, store), "document")
        .select("wanted", split("text", "\n").alias("lines"))
        .select("lines", inline("wanted"))
        .select(
            *_LINE_KEY_COLUMNS,
            "first",
            _normalised_words(get("lines", col("first.line_number"))),
        )
    )
    return normalised_lines.distinct().withColumn("node", monotonically_increasing_id())


def _filter_similar_pairs(
    pairs: DataFrame, lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Keep the node pairs (`a`, `b`) whose `words`, as arrays or joined strings, meet the edit similarity threshold."""
    line_text = concat_ws(" ", "words")
    for side in "ab":
        node_texts = lines.select("node", line_text, length(line_text))
        pairs = pairs.join(
            node_texts.toDF(side, f"words_{side}", f"length_{side}"), side
        )

    def is_within_distance(max_edits: Column) -> Column:
        is_similar = lines_within_edit_distance(
            col("words_a"), col("words_b"), max_edits
        )
        return when(
            F.abs(col("length_a") - col("length_b")) > max_edits, False
        ).otherwise(is_similar)

    return pairs.filter(
        bind_once(is_within_distance, _max_edit_distance(min_similarity))
    )


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    rows = docs.select(document_key(), struct("*").alias("row")).join(
        removals, "document", "left"
    )
    rows = rows.withColumns(
        {"removed": coalesce("removed", array()), "lines": split("row.text", "\n")}
    )
    retained_line_numbers = array_except(
        sequence(lit(0), array_size("lines") - 1), "removed"
    )
    updated_row = (
        col("row")
        .withField(
            "text",
            array_join(
                transform(
                    retained_line_numbers, lambda line_number: get("lines", line_number)
                ),
                "\n",
            ),
        )
        .withField(
            "n_lines", when(col("row.text") != "", array_size("lines")).otherwise(0)
        )
        .withField("n_removed_lines", array_size("removed"))
    )
    return rows.withColumn("row", updated_row).select("row.*")
