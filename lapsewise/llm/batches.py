"""Running NumPy code over texts inside tasks, and adding up the arrays that tasks produce."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# A task works on about this much text at a time, or on one longer text, which bounds its memory.
MAX_BATCH_BYTES = 2**20
VALUES_PER_CHUNK = 4096
CHUNK_SCHEMA = "piece int, values array<double>"

Texts = Sequence[bytes]
Fields = Mapping[str, np.ndarray | pa.Array]


def to_utf8_bytes(column: str = "text") -> Column:
    """A text column as valid UTF-8 bytes, of which null has none."""
    return make_valid_utf8(coalesce(col(column), lit(""))).cast("binary")


def map_texts(
    measure: Callable[[Texts], Fields], fields: str, column: str = "text"
) -> Column:
    """A struct of `fields` for every text. `measure` takes several texts and gives one array for each field."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.record_batch(dict(measure(part))).to_struct_array()
                for part in _iter_batches(texts)
            ]
        )

    return arrow_udf(apply, fields)(to_utf8_bytes(column))


def _iter_batches(texts: pa.Array) -> Iterator[Texts]:
    part, size = [], 0
    for text in texts:
        part.append(text.as_py())
        size += len(part[-1])
        if size >= MAX_BATCH_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut `values` into consecutive lists."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_array_chunks(array: np.ndarray) -> pa.RecordBatch:
    """One task's array as rows of `PIECES`, for `sum_pieces`."""
    starts = np.arange(0, array.size, VALUES_PER_CHUNK)
    values = to_list_array(
        array.ravel().astype(float), np.minimum(VALUES_PER_CHUNK, array.size - starts)
    )
    return pa.record_batch(
        {"piece": np.arange(len(starts), dtype=np.int32), "values": values}
    )


def sum_array_chunks(pieces: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Add up all tasks' arrays in a shuffle, so that only the total is fetched."""
    totals = pieces.groupBy("piece").agg(
        vector_to_array(Summarizer.sum(array_to_vector("values"))).alias("total")
    )
    ordered = totals.toArrow().sort_by("piece")["total"].combine_chunks()
    return ordered.flatten().to_numpy().reshape(shape)
