"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

Fingerprints are bucketed under a family of bit masks. For any pair within the Hamming radius, at
least one mask clears all differing bits, so there are no false negatives (Pagh, "Locality-sensitive
Hashing without False Negatives", 2016). Oversized buckets are split recursively on the bits their
mask excludes, which preserves that guarantee. Buckets emit spanning trees instead of all pairs, and
fingerprints are deduplicated before comparison.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    struct,
)

from marginbook.llm.texts import row_key, text_bytes
from marginbook.operators.components import connected_components
from marginbook.operators.skew import join_skewed, join_salted
from marginbook.sinks import materialize

SHINGLE_WORDS = 3
DEFAULT_MAX_DISTANCE = 3
# The number of masks doubles with each bit of Hamming distance.
MAX_SUPPORTED_DISTANCE = 7
SEED = 42
BUCKET_SIZE = 1024
BLOCK_SHINGLES = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text.

    A bit is set if it is set in over half of the shingles' XXH64 hashes. Words are split on ASCII
    whitespace, and only A-Z are lowercased. Repeated shingles count each time. A text with fewer
    than ``shingle_words`` words forms one shingle. Null text or text with no words returns 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(_fingerprint(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, np.int64))

    return simhash(text_bytes(text))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """Group ``docs`` (doc_id, text) into connected components of near-duplicates.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Returns
    one row per input row, including duplicates and null ids, with ``doc_id``, ``fingerprint`` and
    ``component_id`` (the group's smallest id, null only if all its ids are null). Null and empty
    texts have fingerprint 0 and are matched like any other. Empty input returns no rows, and other
    columns are ignored.
    """
    rows, groups = _group_by_fingerprint(docs, shingle_words, max_distance)
    joined = join_salted(rows, groups, ["group"])
    return joined.select(
        "row.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `near_duplicate_groups`.

    Keeps the row with the smallest id, sorting nulls last and breaking ties by text hash. The
    choice among rows with the same id and text is arbitrary.
    """
    _, groups = _group_by_fingerprint(docs, shingle_words, max_distance)
    # Cast to the exact type of the materialized keys so the join can reuse the aggregation's shuffle.
    join_key = row_key(docs).cast(groups.schema["first"].dataType)
    keyed = docs.select(join_key.alias("first"), struct("*").alias("whole"))
    deduplicated = keyed.groupBy("first").agg(any_value("whole").alias("whole"))
    return deduplicated.join(groups, "first", "left_semi").select("whole.*")


def covering_masks(max_distance: int, parent_mask: int = 0) -> list[int]:
    """Build a covering family of signed 64-bit masks that extend ``parent_mask``.

    For any ``max_distance`` free bits (those outside ``parent_mask``), some mask clears them all.

    Each free bit is assigned a non-zero vector of max_distance + 1 bits. Each such vector defines a
    mask of the bits whose vectors have an odd dot product with it. The differing bits are too few
    to span that space, so some vector has an even dot product with all of them. Unit vectors are
    assigned first so that every mask includes at least one free bit.
    """
    vectors = sorted(range(1, 2 << max_distance), key=int.bit_count)
    bit_values = [*(1 << position for position in range(63)), -(1 << 63)]
    free_bits = [bit for bit in bit_values if not parent_mask & bit]
    bit_vectors = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)]
    return [
        parent_mask
        + sum(
            bit
            for bit, bit_vector in bit_vectors
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = DEFAULT_MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return (node, parent) edges connecting near-duplicate values of the ``fingerprint`` column.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    Pairwise comparison is limited to buckets of at most ``bucket_size`` fingerprints.
    """
    if (
        not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE
        or bucket_size < 1 << max_distance
    ):
        raise ValueError(
            f"need a distance of 0 to {MAX_SUPPORTED_DISTANCE} and buckets of 2^distance"
        )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_spanning_trees(batch["members"], max_distance) for batch in batches)

    spark = fingerprints.sparkSession
    bucket_keys = ["mask", "shown"]
    pending = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("mask")
    ).distinct()
    pending, masks, completed = materialize(pending), [0], []
    while masks:
        refinements = {
            "mask": masks,
            "finer": [covering_masks(max_distance, mask) for mask in masks],
        }
        refined = pending.join(
            broadcast(spark.createDataFrame(pa.table(refinements))), "mask"
        )
        entries = refined.select("fingerprint", explode("finer").alias("mask"))
        entries = entries.withColumn("shown", expr("fingerprint & mask"))
        if completed:
            # Deduplicate because two parent masks can produce the same refined mask.
            entries = entries.distinct()
        bucket_counts = materialize(
            entries.groupBy(bucket_keys).count().where("count > 1")
        )
        with_counts = join_skewed(entries, bucket_counts, bucket_keys)
        is_oversized = col("count") > bucket_size
        completed.append(with_counts.where(~is_oversized))
        masks = bucket_counts.where(is_oversized).agg(collect_set("mask")).first()[0]
        if masks:
            pending = materialize(
                with_counts.where(is_oversized).select("fingerprint", "mask")
            )
    buckets = reduce(DataFrame.union, completed).groupBy(bucket_keys)
    members = buckets.agg(collect_list("fingerprint").alias("members")).select(
        "members"
    )
    return members.mapInArrow(build_edges, "node long, parent long").distinct()


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    hash_bytes = np.fromiter(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hash_bytes), BLOCK_SHINGLES):
        bits = np.unpackbits(
            hash_bytes[start : start + BLOCK_SHINGLES].ravel()
        ).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hash_bytes)).tobytes()


def _spanning_trees(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Build spanning trees of near-duplicate fingerprints using union-find.

    Vectorized across buckets: each pass compares every member with the one ``offset`` positions
    after it in the same bucket.
    """
    members = buckets.flatten().to_numpy()
    sizes = pc.list_value_length(buckets).to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    fingerprints, node_ids = np.unique(members, return_inverse=True)
    parent_ids = np.arange(len(fingerprints))

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while ((ancestors := parent_ids[parent_ids[nodes]]) != parent_ids[nodes]).any():
            parent_ids[nodes] = ancestors
        return ancestors

    indices = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        indices = indices[indices + offset < bucket_ends[indices]]
        distances = np.bitwise_count(
            (members[indices] ^ members[indices + offset]).view(np.uint64)
        )
        match_indices = indices[distances <= max_distance]
        pairs = np.array([node_ids[match_indices], node_ids[match_indices + offset]])
        while ((pairs := np.sort(find_roots(pairs), axis=0))[0] != pairs[1]).any():
            np.minimum.at(parent_ids, pairs[1], pairs[0])
    parents = fingerprints[find_roots(np.arange(len(fingerprints)))]
    return pa.record_batch({"node": fingerprints, "parent": parents}).filter(
        fingerprints != parents
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return group assignments (row, fingerprint, group) and canonical row keys (group, first)."""
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    rows = materialize(docs.select(row_key(docs).alias("row"), fingerprint_col))
    components = connected_components(
        find_spanning_edges(rows, max_distance), "node", "parent"
    )
    components = materialize(components.withColumnRenamed("node", "fingerprint"))
    joined = join_salted(rows, components, ["fingerprint"], "left")
    group_id = coalesce("component", "fingerprint").alias("group")
    rows = materialize(joined.select("row", "fingerprint", group_id))
    canonical_key = F.min(struct(isnull("row.doc_id"), "row"))["row"].alias("first")
    return rows, materialize(rows.groupBy("group").agg(canonical_key))
