"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from lapsewise.frames import lookup_side
from lapsewise.llm.batches import Fields, Texts, map_texts
from lapsewise.llm.components import label_connected_components
from lapsewise.llm.documents import (
    document_key,
    require_document_columns,
    exclude_documents,
)
from lapsewise.llm.simhash import (
    FINGERPRINT_BITS,
    find_cross_label_pairs,
    sample_similar_pairs,
)
from lapsewise.workspace import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint`, and `component_id`, the smallest id in its group.

    Text is split on ASCII whitespace with A-Z lower-cased, and shingles are weighted by frequency. A text shorter
    than a shingle is treated as one shingle. Null and empty texts have fingerprint 0, so they form one group.
    Groups are connected components of fingerprints within Hamming distance `max_distance`. `component_id` is null
    only if the group has no non-null id, and duplicate rows get the same result.
    """
    fingerprints = stage(_compute_fingerprints(docs, shingle_words))
    return (
        fingerprints.join(
            _find_group_representatives(fingerprints, max_distance),
            "fingerprint",
            "left",
        )
        .withColumn("copy", explode(sequence(lit(1), "rows")))
        .select(
            "document.doc_id",
            "fingerprint",
            coalesce("first.doc_id", "document.doc_id").alias("component_id"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the `near_duplicate_groups`.

    The row with the smallest id is kept, and ties are broken by a hash of the row contents.
    """
    fingerprints = stage(_compute_fingerprints(docs, shingle_words))
    grouped = fingerprints.join(
        _find_group_representatives(fingerprints, max_distance), "fingerprint"
    )
    duplicates = stage(grouped.filter("document != first OR rows > 1"))
    # Tie-breaking is needed only when a group's representative document itself has multiple rows.
    tied_documents = lookup_side(
        duplicates.filter("document = first").select("document")
    )
    tied_rows = docs.select(document_key(), struct("*").alias("row")).join(
        tied_documents, "document"
    )
    selected_rows = tied_rows.groupBy("document").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return exclude_documents(docs, duplicates).union(selected_rows.select("row.*"))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each distinct `document` with its `fingerprint` and row count (`rows`)."""
    require_document_columns(docs)
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_batch(texts: Texts) -> Fields:
        return {
            "fingerprint": np.array(
                [_simhash_text(text, shingle_words) for text in texts], np.int64
            )
        }

    fingerprints = docs.select(
        document_key(),
        map_texts(fingerprint_batch, "fingerprint bigint")["fingerprint"].alias(
            "fingerprint"
        ),
    )
    return fingerprints.groupBy("document", "fingerprint").agg(count("*").alias("rows"))


def _simhash_text(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer, with each bit set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, i, None) for i in range(min(shingle_words, len(words))))),
    )
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8
    )
    bits = np.unpackbits(hashes).reshape(-1, FINGERPRINT_BITS)
    return int.from_bytes(
        np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2), signed=True
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each `fingerprint` to the `first` document in its group, omitting single-row groups."""
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min("document").alias("first"), F.sum("rows").alias("rows")
        )
    )
    sampled_edges = stage(sample_similar_pairs(distinct_fingerprints, max_distance))
    nodes = sampled_edges.select(
        explode(array("a", "b")).alias("fingerprint")
    ).distinct()
    labels = stage(
        label_connected_components(
            nodes.withColumn("label", col("fingerprint")), sampled_edges
        )
    )
    remaining_edges = find_cross_label_pairs(labels, max_distance).selectExpr(
        "a.label AS a", "b.label AS b"
    )
    labelled = distinct_fingerprints.join(
        label_connected_components(labels, remaining_edges), "fingerprint", "left"
    ).filter("label IS NOT NULL OR rows > 1")
    members = stage(labelled.withColumn("label", coalesce("label", "fingerprint")))
    representatives = lookup_side(
        members.groupBy("label").agg(F.min("first").alias("first"))
    )
    return lookup_side(
        members.select("fingerprint", "label")
        .join(representatives, "label")
        .drop("label")
    )
