"""Content-defined chunking and duplicate chunk detection.

Text is split wherever a rolling hash of the last few bytes falls below a threshold. Boundaries
depend on the content, so a passage produces the same chunks regardless of its offset.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

from marginbook.llm.texts import flatten_bytes, slice_by_bytes
from marginbook.sinks import materialize

WINDOW_BYTES = 16
HASH_BASE = 0x9E3779B1
SLICE_BYTES = 1 << 20
# The Bloom filter is sent to every task, so it is capped at 32 MB. Its false positive rate rises
# as it fills up.
MAX_FILTER_WORDS = 1 << 22
# Shifts applied to a chunk's hash to select its three bit positions within a Bloom filter word.
BIT_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class Chunks:
    """Text chunks with their offsets (``bounds``) into ``data``, hashes and source row indices."""

    data: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, chunk_bytes: int) -> Self:
        """Split texts at character boundaries into chunks of about ``chunk_bytes``.

        Empty text produces no chunks.
        """
        data, text_offsets = flatten_bytes(texts)
        block_starts = range(0, len(data), SLICE_BYTES)
        cut_points = np.concatenate(
            [
                text_offsets[:0],
                *(
                    _find_chunk_boundaries(data, start, chunk_bytes)
                    for start in block_starts
                ),
            ]
        )
        # Discard cut points whose hash window overlaps the previous text.
        cut_points = cut_points[
            cut_points
            - text_offsets[np.searchsorted(text_offsets, cut_points, "right") - 1]
            >= WINDOW_BYTES
        ]
        candidates = np.union1d(cut_points, text_offsets)
        bounds = np.union1d(
            candidates[1:][np.diff(candidates) >= chunk_bytes // 8], text_offsets
        )
        view = memoryview(data)
        hashes = (
            xxhash.xxh3_64_intdigest(view[start:stop])
            for start, stop in pairwise(bounds.tolist())
        )
        row_indices = np.searchsorted(text_offsets, bounds[:-1], "right") - 1
        return cls(
            data, bounds, np.fromiter(hashes, np.uint64).view(np.int64), row_indices
        )


def _find_chunk_boundaries(
    data: np.ndarray, start: int, chunk_bytes: int
) -> np.ndarray:
    """Return the end offsets of windows that start in this block and hash below the threshold."""
    hashes = data[
        start : min(start + SLICE_BYTES + WINDOW_BYTES, len(data)) - 1
    ].astype(np.uint32)
    width = 1
    while width < WINDOW_BYTES:
        # Combine the polynomial hashes of two adjacent windows to double the window width.
        hashes = (
            hashes[:-width] * np.uint32(pow(HASH_BASE, width, 1 << 32)) + hashes[width:]
        )
        width *= 2
    cut_points = (
        np.flatnonzero(hashes * np.uint32(HASH_BASE) < (1 << 32) // chunk_bytes)
        + start
        + width
    )
    return cut_points[data[cut_points] & 0xC0 != 0x80]


@dataclass(frozen=True)
class DuplicateChunkFilter:
    """A Bloom filter of chunks that occur more than once. It has no false negatives."""

    words: np.ndarray

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        words = self.words[hashes & (len(self.words) - 1)]
        return np.all(
            [words >> (hashes >> shift & 63) & 1 for shift in BIT_SHIFTS], axis=0
        )


def find_duplicate_chunks(docs: DataFrame, chunk_bytes: int) -> DuplicateChunkFilter:
    """Build a Bloom filter of duplicate chunks in non-null ``text``. Only hashes are shuffled."""

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
                yield pa.record_batch(
                    {"hash": Chunks.of(batch["text"][row_slice], chunk_bytes).hashes}
                )

    counts_df = (
        docs.select("text").mapInArrow(hash_chunks, "hash long").groupBy("hash").count()
    )
    duplicates_df = materialize(counts_df.where("count > 1").select("hash"))
    words = np.zeros(
        min(1 << duplicates_df.count().bit_length(), MAX_FILTER_WORDS), np.int64
    )
    bitmask_sql = " | ".join(
        f"(1L << int((hash >> {shift}) & 63))" for shift in BIT_SHIFTS
    )
    word_index = col("hash").bitwiseAND(len(words) - 1).alias("word")
    word_masks = (
        duplicates_df.groupBy(word_index)
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return DuplicateChunkFilter(words)
