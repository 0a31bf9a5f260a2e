"""Tests for bin-packing documents into shards."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from marginbook.llm import queries
from marginbook.llm.sharding import BYTES_TOLERANCE, Bins, assign_shards, write_shards
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    random_text,
    run_sql,
)
from tests.support import collect_by_key, collect_rows, collect_values


def shard_totals(rows: list[dict]) -> np.ndarray:
    """Return byte, token and row totals per shard, asserting that its slots are contiguous."""
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append((row["size"], row["tokens"], 1, row["slot"]))
    for shard_rows in shards.values():
        assert sorted(slot for *_, slot in shard_rows) == list(range(len(shard_rows)))
    return np.array([np.sum(shard_rows, axis=0)[:3] for shard_rows in shards.values()])


def relative_range(loads: np.ndarray) -> np.ndarray:
    return np.ptp(loads, axis=0) / loads.mean(axis=0)


def test_placement_maximizes_dot_product_with_remaining_capacity():
    bins = Bins(2, np.array([20.0, 20, 20]))
    loads = [[2, 8, 1], [3, 1, 7], [1, 5, 0], [1, 0, 5]]
    assert [bins.place(np.array(load)) for load in loads] == [0, 1, 1, 0]


@pytest.mark.parametrize("lanes", [3, 256])
def test_balances_bytes_tokens_and_rows_for_mixed_documents(spark, lanes):
    generators = [
        lambda n: f"{n}" + "x" * (n % 900),
        lambda n: f"{n}" + " x" * (n % 200),
        str,
    ]
    docs = make_documents_df(spark, [(n, generators[n % 3](n)) for n in range(6000)])
    loads = shard_totals(collect_rows(assign_shards(docs, 5, lanes=lanes)))
    assert len(loads) == 5 and (relative_range(loads) < 0.03).all()


def test_skewed_duplicate_group_stays_in_one_shard_with_bytes_balanced(spark):
    docs = make_documents_df(
        spark,
        [(n, random_text(n, n % 90 + 5) if n % 3 else "same") for n in range(6000)],
    )
    rows = collect_rows(assign_shards(docs, 8))
    assert len({row["shard"] for row in rows if row["doc_id"] % 3 == 0}) == 1
    assert relative_range(shard_totals(rows))[0] < 1.1 * BYTES_TOLERANCE
    repartitioned_rows = collect_rows(assign_shards(docs.repartition(7), 8))
    assert sorted(map(str, repartitioned_rows)) == sorted(map(str, rows))


def test_write_preserves_edge_case_rows_and_columns(spark, target):
    docs = make_documents_df(spark, edge_case_documents())
    write_shards(docs, target, 4)
    written = spark.read.parquet(target)
    columns = ["doc_id", "text", "group", "draw"]
    assert collect_values(written, *columns) == collect_values(docs, *columns)
    assert shard_totals(collect_rows(written))[:, 2].sum() == len(edge_case_documents())
    null_row, empty_row = collect_values(
        written.where("doc_id < 3"), "size", "tokens", "shard"
    )
    assert null_row == empty_row and null_row[:2] == (1, 0)


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 8).count() == 0


def test_sample_shards_are_balanced_with_duplicates_colocated(spark, sample_dir):
    plan = collect_by_key(queries.shard_plan(spark, sample_dir), "doc_id")
    shard_by_text = {}
    for doc in run_sql("FROM documents", sample_dir).to_pylist():
        row = plan[doc["doc_id"]]
        text_bytes = doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        assert shard_by_text.setdefault(text_bytes, row["shard"]) == row["shard"]
    loads = shard_totals(list(plan.values()))
    assert len(loads) == 8 and (relative_range(loads) < BYTES_TOLERANCE).all()
