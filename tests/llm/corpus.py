"""Small test corpora. All texts, languages and offensive terms are synthetic."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni mo yo".split(),
    "bb": "str brü sch ung ge heit pf ö zw ch".split(),
    "cc": "да но ле ви ро ша мы чу ко зе".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "fingerprint",
    "label",
    "size",
    "key",
    "words",
    "found",
    "shard",
    "score",
    "odd.name",
)


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random words of one to three syllables, about 10% of them followed by a full stop."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and a duplicate ID."""
    return [
        (9001, None, "aa", "web"),
        (9002, "", None, "web"),
        (9003, " \t\r\n\x0b\x0c", "aa", None),
        (9004, "12 34 !? €", "aa", "web"),
        (9005, generate_text(9005, 60_000), "aa", "books"),
        (9006, generate_text(9006, 80), "aa", None),
        (9006, generate_text(9006, 80), "aa", None),
        (9007, generate_text(9007, 70), "aa", "web"),
        (9007, generate_text(9008, 90, "bb"), "bb", "books"),
        (9009, "ÉCOLE École \x00école 😀", None, "web"),
        (None, generate_text(9010, 60), "aa", "web"),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from rows of at least ID and text, adding columns to expose name collisions."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return (
        make_df(spark, padded_rows, DOCUMENTS_SCHEMA)
        .coalesce(3)
        .select("*", *extra_columns)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_simhash(features: Sequence[str]) -> int:
    """Compute the unsigned 64-bit SimHash fingerprint one bit at a time."""
    hashes = np.array(
        [xxhash.xxh64_intdigest(feature.encode(), 42) for feature in features],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: frozenset(component) for node, component in components.items()}
