"""Tests comparing SimHash near-duplicate detection with a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from marginbook.llm import queries, simhash
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    random_text,
    run_sql,
    table,
)
from tests.support import collect_values


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    digests = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    hashes = np.array(digests, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def within_hamming_distance(left: int, right: int, max_distance: int) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= max_distance


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_distance_at_both_levels(distance):
    for fixed_mask in (0, simhash.covering_masks(distance)[-1]):
        masks = simhash.covering_masks(distance, fixed_mask)
        assert all(mask & fixed_mask == fixed_mask for mask in masks)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        for flipped in map(sum, combinations(free_bits, distance)):
            assert any(flipped & mask == 0 for mask in masks)


@pytest.mark.parametrize(("distance", "bucket_size"), [(3, 1024), (3, 16), (1, 4)])
def test_spanning_edges_match_brute_force_components_with_skew(
    spark, distance, bucket_size
):
    rng = random.Random(1)
    bits = [1 << bit for bit in range(64)]
    centres = [rng.getrandbits(64) for _ in range(100)]
    nodes = {
        (centre ^ sum(rng.sample(bits, rng.randrange(6)))) - 2**63
        for centre in centres * 4 + centres[:1] * 500
    }
    fingerprints = table(spark, zip([*nodes, *nodes]), fingerprint=pa.int64())
    edges = simhash.find_spanning_edges(fingerprints, distance, bucket_size).collect()
    pairs = [
        pair
        for pair in combinations(nodes, 2)
        if within_hamming_distance(*pair, distance)
    ]
    assert reference_components(nodes, edges) == reference_components(nodes, pairs)


def test_edge_case_rows_match_reference_fingerprints_and_groups(spark):
    rows = edge_case_documents()
    groups = simhash.near_duplicate_groups(make_documents_df(spark, rows)).collect()
    group_ids = [1, 1, 1, None, 1, 5, 5, 6, 6, 8, 9, 10]
    expected = [
        (n, reference_fingerprint(text), group_id)
        for (n, text), group_id in zip(rows, group_ids)
    ]
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(20, 5000)
    near_duplicates = [
        (22, text),
        (21, text.upper() + " more"),
        (None, text.replace(" ", "\n")),
    ]
    docs = make_documents_df(spark, edge_case_documents() + near_duplicates)
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_values(deduplicated, "doc_id")] == [
        1,
        5,
        6,
        6,
        8,
        9,
        10,
        21,
        None,
    ]


def test_empty_input_produces_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_sample_components_match_brute_force(spark, sample_dir):
    docs = run_sql("FROM documents", sample_dir).to_pylist()
    hashes = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    pairs = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if within_hamming_distance(hashes[a], hashes[b], 3)
    ]
    groups = reference_components(hashes, pairs)
    expected = [(n, f"{hashes[n]:016x}", min(group)) for group in groups for n in group]
    result = queries.simhash_components(spark, sample_dir)
    assert collect_values(result, "doc_id", "fingerprint", "component_id") == sorted(
        expected
    )
