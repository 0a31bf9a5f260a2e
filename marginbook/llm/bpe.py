"""Byte-pair encoding (BPE) with chunk-level deduplication.

Texts are split into content-defined chunks. Each distinct duplicated chunk is encoded once for the
whole corpus and reused by the documents that contain it. A chunk boundary may fall inside a word,
so the text around each boundary is re-encoded in an expanding window until the window's tokens
match those on both sides.

Documents with no duplicate chunks are encoded map-side, without a shuffle.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
)
from tokenizers import Tokenizer

from marginbook.llm.chunking import (
    SLICE_BYTES,
    Chunks,
    DuplicateChunkFilter,
    find_duplicate_chunks,
)
from marginbook.llm.texts import (
    batch_by_size,
    flatten_bytes,
    rows_in,
    slice_by_bytes,
    sanitize_text,
)
from marginbook.sinks import materialize

CHUNK_BYTES = 512
MAX_CACHED_WORDS = 300_000
MAX_CACHED_WORD_LENGTH = 64
WORDS_PER_CALL = 1000
TOKEN_ID_DTYPE = np.dtype("<u4")
# No token spans the boundary before this space, so each side can be encoded independently.
WORD_START = re.compile(r" (?=\S)")
PROBE_TEXT = "It's  a\n\n probe's 'tail , 12 345 e ́ ΟΔΟΣ İ\t x !? . "


class WordEncoder:
    """Encodes text into packed token ids, using a bounded per-word cache (``known``)."""

    def __init__(
        self, tokenizer: Tokenizer, word_cache: dict[str, bytes] | None = None
    ):
        self.tokenizer = tokenizer
        self.known = {} if word_cache is None else word_cache

    def encode(self, text: str) -> bytes:
        prefix, *words = WORD_START.split(text)
        encoded_words = list(map(self.known.get, words))
        if cache_misses := [
            i for i, packed_ids in enumerate(encoded_words) if packed_ids is None
        ]:
            for i, packed_ids in zip(
                cache_misses, self._learn([words[i] for i in cache_misses])
            ):
                encoded_words[i] = packed_ids
        return self.encode_afresh(prefix) + b"".join(encoded_words)

    def encode_afresh(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids if text else []
        return np.array(ids, TOKEN_ID_DTYPE).tobytes()

    def _learn(self, words: list[str]) -> Iterator[bytes]:
        """Encode and cache words, each with a leading space.

        Words are batched because the overhead of a tokenizer call costs as much as encoding a word.
        """
        for word_batch in batched(words, WORDS_PER_CALL):
            if len(self.known) > MAX_CACHED_WORDS:
                # Evict the newest half of the cache, since frequent words are cached early.
                for _ in range(MAX_CACHED_WORDS // 2):
                    self.known.popitem()
            encoding = self.tokenizer.encode(
                " " + " ".join(word_batch), add_special_tokens=False
            )
            packed_ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
            offsets = encoding.offsets
            start = char_offset = 0
            for word in word_batch:
                char_offset += len(word) + 1
                stop = bisect_left(offsets, (char_offset,)) * TOKEN_ID_DTYPE.itemsize
                if len(word) <= MAX_CACHED_WORD_LENGTH:
                    self.known[word] = packed_ids[start:stop]
                yield packed_ids[start:stop]
                start = stop


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file, which only needs to exist on the driver.

    Truncation, padding and post-processing are disabled. Raises ValueError if the tokenizer doesn't
    encode words independently (e.g. with dropout or stripping), as chunked encoding requires.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None
    added_tokens = (
        f"{token.content} a  "
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = PROBE_TEXT + "".join(added_tokens)
    encoder = WordEncoder(tokenizer)
    dropout = getattr(tokenizer.model, "dropout", None)
    if dropout or encoder.encode(probe) != encoder.encode_afresh(probe):
        raise ValueError(f"{path} doesn't encode words independently of each other")
    return tokenizer


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    with_decoded: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), exactly matching the tokenizer's output on each full text.

    Returns one row per input row, including duplicates and null ids, with columns ``doc_id``,
    ``ids``, ``packed_ids`` (the ids as little-endian unsigned 32-bit integers) and, if
    ``with_decoded`` is set, the ``decoded`` text. No special tokens are added. Null text is treated
    as empty and has no ids, empty input produces no rows, and other columns are ignored. ``docs``
    is scanned three times and must be deterministic.
    """
    texts_df = docs.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    # Each Python worker has its own copy, so its word cache is reused across tasks.
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))
    duplicate_filter = find_duplicate_chunks(texts_df, chunk_bytes)

    def encode_unshared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(*encoder_broadcast.value)
        unshared_batches = (
            batch.filter(~has_shared)
            for batch, _, _, has_shared in _chunk_batches(
                batches, duplicate_filter, chunk_bytes
            )
        )
        rows = (
            (doc_id, encoder.encode(text))
            for doc_id, text in rows_in(unshared_batches, "text")
        )
        return _build_result_batches(rows, encoder.tokenizer, with_decoded)

    def reassemble_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(*encoder_broadcast.value)
        documents = (
            zip(*parts) for _, parts in groupby(rows_in(batches, "text"), itemgetter(0))
        )
        rows = (
            (doc_ids[0], merge_encoded_parts(encoder, *parts))
            for _, _, doc_ids, *parts in documents
        )
        return _build_result_batches(rows, encoder.tokenizer, with_decoded)

    schema = (
        "doc_id long, ids array<int>, packed_ids binary"
        + ", decoded string" * with_decoded
    )
    parts_df = _encode_shared_chunks(
        materialize(_split_into_parts(texts_df, duplicate_filter, chunk_bytes)),
        encoder_broadcast,
    )
    sorted_df = parts_df.repartition("document").sortWithinPartitions(
        "document", "number"
    )
    return texts_df.mapInArrow(encode_unshared, schema).union(
        sorted_df.mapInArrow(reassemble_documents, schema)
    )


def decode(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode an array of token ids to text, keeping special tokens.

    A null array decodes to an empty string, and unknown ids are skipped.
    """

    @arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Decoder(tokenizer).decode, batches)

    return decoded(coalesce(F.filter(ids, lambda token_id: token_id >= 0), array()))


def merge_encoded_parts(
    encoder: WordEncoder, parts: Sequence[str], part_ids: Sequence[bytes | None]
) -> bytes:
    """Return the packed token ids of the concatenated parts, reusing any precomputed encodings."""
    text = "".join(parts)
    offsets = [0, *accumulate(map(len, parts))]
    encoded = [
        encoder.encode(part) if ids is None else ids
        for part, ids in zip(parts, part_ids)
    ]
    # Invariant: `merged` is the exact encoding of the text before the part at `index`.
    merged, index = bytearray(encoded[0]), 1
    while index < len(parts):
        boundary, radius = offsets[index], 8
        while True:
            start, stop = _find_boundary_window(text, boundary, radius)
            while stop > offsets[index + 1]:
                index += 1
            left_ids = encoder.encode(text[start:boundary])
            right_ids = encoder.encode(text[offsets[index] : stop])
            window_ids = encoder.encode(text[start:stop])
            first_id = left_ids[: TOKEN_ID_DTYPE.itemsize]
            last_id = right_ids[-TOKEN_ID_DTYPE.itemsize :]
            left_matches = merged.endswith(left_ids) and window_ids.startswith(first_id)
            right_matches = encoded[index].startswith(
                right_ids
            ) and window_ids.endswith(last_id)
            if (left_matches or start == 0) and (right_matches or stop == len(text)):
                break
            radius *= 2
        merged[len(merged) - len(left_ids) :] = (
            window_ids + encoded[index][len(right_ids) :]
        )
        index += 1
    return bytes(merged)


def _find_boundary_window(text: str, boundary: int, radius: int) -> tuple[int, int]:
    """Return the window of ``radius`` around a boundary, extended to word starts or text ends."""
    start = max(boundary - radius, 0)
    while start and not WORD_START.match(text, start):
        start = max(text.rfind(" ", 0, start), 0)
    next_word = WORD_START.search(text, boundary + radius)
    return start, next_word.start() if next_word else len(text)


def _chunk_batches(
    batches: Iterable[pa.RecordBatch],
    duplicate_filter: DuplicateChunkFilter,
    chunk_bytes: int,
) -> Iterator[tuple[pa.RecordBatch, Chunks, np.ndarray, np.ndarray]]:
    """Yield batch slices with their chunks and masks of shared chunks and rows containing them."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
            chunks = Chunks.of(batch["text"][row_slice], chunk_bytes)
            is_shared = duplicate_filter.holds(chunks.hashes)
            has_shared = (
                np.bincount(
                    chunks.rows[is_shared], minlength=row_slice.stop - row_slice.start
                )
                > 0
            )
            yield batch[row_slice], chunks, is_shared, has_shared


def _split_into_parts(
    texts_df: DataFrame, duplicate_filter: DuplicateChunkFilter, chunk_bytes: int
) -> DataFrame:
    """Split documents into shared chunks and the spans between them.

    Documents with no shared chunks are omitted.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunks, is_shared, has_shared in _chunk_batches(
            batches, duplicate_filter, chunk_bytes
        ):
            is_first_chunk = np.diff(chunks.rows, prepend=-1) > 0
            part_starts = np.flatnonzero(
                is_first_chunk | is_shared | np.roll(is_shared, 1)
            )
            offsets = np.append(chunks.bounds[part_starts], len(chunks.data)).astype(
                np.int32
            )
            buffers = pa.py_buffer(offsets), pa.py_buffer(chunks.data)
            row_indices = chunks.rows[part_starts]
            columns = {
                "number": np.arange(len(row_indices))
                - np.searchsorted(row_indices, row_indices),
                "doc_id": batch["doc_id"].take(row_indices),
                "text": pa.StringArray.from_buffers(len(row_indices), *buffers),
                "is_shared": is_shared[part_starts],
            }
            yield pa.record_batch(columns).filter(has_shared[row_indices])

    parts_df = texts_df.mapInArrow(
        split_batches, "number long, doc_id long, text string, is_shared boolean"
    )
    return parts_df.select(
        (monotonically_increasing_id() - col("number")).alias("document"),
        "number",
        "doc_id",
        "text",
        "is_shared",
    )


def _encode_shared_chunks(
    parts_df: DataFrame, encoder_broadcast: Broadcast
) -> DataFrame:
    """Add ``packed_ids`` to shared chunks, co-locating duplicates so each is encoded once.

    Spark splits skewed partitions, so a very frequent chunk is encoded once per split.
    """

    def encode_sorted_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode_cached = lru_cache(maxsize=1)(
            WordEncoder(*encoder_broadcast.value).encode
        )
        for batch in batches:
            ids = [encode_cached(text.as_py()) for text in batch["text"]]
            yield batch.append_column("packed_ids", pa.array(ids, pa.binary()))

    shared_df, unshared_df = (
        parts_df.where(condition).drop("is_shared")
        for condition in ("is_shared", "NOT is_shared")
    )
    unshared_df = unshared_df.withColumn("packed_ids", lit(None).cast("binary"))
    sorted_df = shared_df.hint("rebalance", "text").sortWithinPartitions("text")
    return unshared_df.union(
        sorted_df.mapInArrow(encode_sorted_chunks, unshared_df.schema)
    )


class Decoder:
    """Decodes Arrow arrays of token ids, matching the tokenizer's output."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.tokens = pa.array(
            map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        max_id = pc.max(ids.values).as_py() or 0
        if (
            self.tokenizer.decoder
            or self.tokens.null_count
            or max_id >= len(self.tokens)
        ):
            texts = (
                self.tokenizer.decode(token_ids.as_py(), skip_special_tokens=False)
                for token_ids in ids
            )
            return pa.array(texts, pa.string())
        # A tokenizer with no decoder just joins tokens with spaces, which is faster in Arrow.
        tokens = pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values))
        return pc.binary_join(tokens, " ")


def _build_result_batches(
    rows: Iterable[tuple[int | None, bytes]], tokenizer: Tokenizer, with_decoded: bool
) -> Iterator[pa.RecordBatch]:
    decoder = Decoder(tokenizer) if with_decoded else None
    for row_batch in batch_by_size(rows, lambda row: len(row[1]) + 8, SLICE_BYTES):
        doc_ids, packed_ids = zip(*row_batch)
        packed_ids = pa.array(packed_ids, pa.binary())
        data, byte_offsets = flatten_bytes(packed_ids)
        offsets = (byte_offsets // TOKEN_ID_DTYPE.itemsize).astype(np.int32)
        ids = pa.ListArray.from_arrays(
            offsets, data.view(TOKEN_ID_DTYPE).astype(np.int32)
        )
        columns = {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "ids": ids,
            "packed_ids": packed_ids,
        }
        yield pa.record_batch(
            columns | ({"decoded": decoder.decode(ids)} if decoder else {})
        )
