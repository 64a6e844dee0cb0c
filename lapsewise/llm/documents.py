"""Shared helpers for operators on document DataFrames."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    lit,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from lapsewise.frames import lookup_side
from lapsewise.schemas import require_columns

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_FIELDS = ("unnamed", "doc_id", "text_hash")


def require_document_columns(docs: DataFrame, *extra_columns: str) -> None:
    """Fail fast if `doc_id`, `text` or any of the `extra_columns` is missing."""
    require_columns(docs, ["doc_id", "text", *extra_columns])


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build the `document` key for joining results back to their rows, even when ids are null or duplicated.

    Keys sort by id, nulls last. Rows with the same id and text are treated as the same document.
    """
    fields = (col("doc_id").isNull(), col("doc_id"), xxhash64("text"))
    return struct(
        *(field.alias(name) for field, name in zip(fields, KEY_FIELDS))
    ).alias("document")


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs` against the `document` keys in `excluded_df`, preserving all columns."""
    keyed_df = docs.select(document_key(), struct("*").alias("row"))
    return keyed_df.join(
        lookup_side(excluded_df.select("document")), "document", "left_anti"
    ).select("row.*")


def bind_once(func: Callable[..., Column], *values: Column) -> Column:
    """Apply `func` to `values` of the same type, evaluating each only once however often `func` references it."""
    return transform(
        array(array(*values)), lambda args: func(*(args[i] for i in range(len(values))))
    )[0]


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the number of leading elements that two arrays share."""
    matches = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return (array_position(array_append(matches, False), False) - 1).cast("int")


def binary_labels(labels: DataFrame) -> DataFrame:
    """Return the distinct (`doc_id`, `label`) rows whose label is 0 or 1."""
    require_columns(labels, ["doc_id", "label"])
    label = col("label").try_cast("double")
    return (
        labels.filter(label.isin(0, 1))
        .select("doc_id", label.cast("int").alias("label"))
        .distinct()
    )
