"""Text utilities for Spark columns and Arrow arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def text_bytes(text: Column | str) -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return concat_ws("", text).cast("binary")


def row_key(docs: DataFrame) -> Column:
    """Build a non-null key that distinguishes documents even with a null or duplicate ``doc_id``."""
    return struct(
        docs["doc_id"].alias("doc_id"), xxhash64(docs["text"]).alias("text_hash")
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split an array into slices of about ``target_bytes`` to limit working memory."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of all text bytes, and each text's offset plus the end offset."""
    binary_texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary_texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def rows_in(
    batches: Iterable[pa.RecordBatch], text_col: str, target_bytes: int = 1 << 20
) -> Iterator[tuple]:
    """Yield rows as tuples, converting in chunks given by `slice_by_bytes` on ``text_col``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[text_col], target_bytes):
            yield from zip(*(column.to_pylist() for column in batch[row_slice].columns))


def batch_by_size(
    rows: Iterable[tuple], size_fn: Callable[[tuple], int], target_size: int
) -> Iterator[list]:
    """Group rows into batches, yielding each as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for row in rows:
        batch.append(row)
        batch_size += size_fn(row)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert a non-empty list of tuples to an Arrow record batch."""
    columns = [
        pa.array(values, data_type)
        for values, data_type in zip(zip(*rows), schema.types)
    ]
    return pa.record_batch(columns, schema=schema)
