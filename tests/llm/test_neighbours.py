"""Tests comparing nearest-neighbour search with brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pytest

from marginbook.llm import queries
from marginbook.llm.crosscheck import LARGEST_INNER_PRODUCTS_SQL
from marginbook.llm.neighbours import VectorIndex
from marginbook.llm.projections import VectorBlock, Projection, chi_square_quantile
from tests.llm.support import run_sql, table, with_conflicting_columns
from tests.support import collect_by_key, collect_values


def make_vectors_df(spark, rows):
    base_df = table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    return with_conflicting_columns(base_df)


def make_block(vectors: np.ndarray) -> VectorBlock:
    projection = Projection.draw(
        vectors.shape[1], 16, np.linalg.norm(vectors, axis=1).max(), 7
    )
    return VectorBlock(np.arange(len(vectors)), vectors, projection)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(1, 0.95) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(16, 0.99) == pytest.approx(32.000, abs=1e-3)


def test_tree_yields_all_rows_ordered_by_projected_distance():
    block = make_block(np.random.default_rng(1).normal(size=(5000, 4)))
    distances = ((block.points - block.points[0] - 0.1) ** 2).sum(axis=1)
    visit_order = []
    for rows, lower_bound in block._nearest_first(block.points[0] + 0.1):
        visit_order += list(rows)
        assert np.delete(distances, visit_order).min(initial=np.inf) >= lower_bound * (
            1 - 1e-9
        )
    assert visit_order == list(np.argsort(distances))


def test_early_termination_skips_most_of_clustered_block(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(50, 32)).repeat(100, 0) + rng.normal(0, 0.2, (5000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    block, visited_rows = make_block(vectors), []
    original_nearest_first = block._nearest_first

    def nearest_first_spy(point):
        for rows, lower_bound in original_nearest_first(point):
            visited_rows.extend(rows)
            yield rows, lower_bound

    monkeypatch.setattr(block, "_nearest_first", nearest_first_spy)
    neighbour_ids, _ = block.search(
        0, vectors[0], 20, chi_square_quantile(16, 0.98), -math.inf
    )
    assert list(neighbour_ids) == list(np.argsort(-(vectors @ vectors[0]))[1:21])
    assert len(visited_rows) < 500


@pytest.mark.parametrize("dimensions", [3, 48])
def test_recall_across_regions_with_varying_norms_and_hot_vector(
    spark, monkeypatch, dimensions
):
    monkeypatch.setattr("marginbook.llm.neighbours.QUERIES_PER_TASK", 60)
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(3000, dimensions)) * rng.uniform(0.5, 2, (3000, 1))
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = VectorIndex.build(vectors_df, block_rows=300)
    assert len(index.regions) == 16 and max(index.blocks) > 3
    neighbours = collect_by_key(
        index.search(vectors_df.where("vec_id % 20 = 0"), 20), "query_id", "vec_id"
    )
    hits = 0
    for query_id in range(0, 3000, 20):
        scores = (matrix * matrix[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        hits += sum(
            (query_id, vec_id) in neighbours
            for vec_id in np.argsort(-scores, kind="stable")[:20]
        )
    assert len(neighbours) == 3000 and hits >= 0.95 * len(neighbours)


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, -1]),
        (4, [-1, 0]),
        (4, [9, 9]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 2, 3],
    ]
    vectors_df = make_vectors_df(
        spark, [*rows, (None, [7, 7]), *enumerate(invalid_vectors, 10)]
    )
    result_df = VectorIndex.build(vectors_df).search(
        vectors_df.where("vec_id NOT IN (2, 3, 4)"), 20
    )
    assert collect_values(result_df, *result_df.columns) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, -1.0),
    ]


def test_float32_vectors_are_stored_as_float32_and_scored_as_float64(spark):
    huge, tiny = 2.0**100, 2.0**-100
    rows = [(0, [huge, 1]), (1, [huge, 0]), (2, [0, tiny]), (3, [2.0**-70, 1])]
    vectors_df = table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))
    index = VectorIndex.build(vectors_df)
    assert dict(index.rows.dtypes)["vector"] == "array<float>"
    result_df = index.search(make_vectors_df(spark, rows[:1]), 20)
    assert collect_values(result_df, "vec_id", "score") == [
        (1, huge * huge),
        (2, tiny),
        (3, 2**30 + 1),
    ]


def test_empty_or_single_vector_index_returns_no_neighbours(spark):
    for rows in ([], [(0, [1.0])]):
        vectors_df = make_vectors_df(spark, rows)
        assert VectorIndex.build(vectors_df).search(vectors_df, 20).count() == 0


def test_sample_recall_against_reference_sql(spark, sample_dir):
    expected = run_sql(LARGEST_INNER_PRODUCTS_SQL, sample_dir).to_pylist()
    neighbours = collect_by_key(
        queries.nearest_embeddings(spark, sample_dir), "query_id", "vec_id"
    )
    keys = [(row["query_id"], row["vec_id"]) for row in expected]
    hits = [
        (row, neighbours[key]) for row, key in zip(expected, keys) if key in neighbours
    ]
    assert len(neighbours) == len(expected) and len(hits) >= 0.95 * len(expected)
    assert all(
        hit["score"] == pytest.approx(row["score"], abs=1e-14) for row, hit in hits
    )


def test_prunes_duplicate_vectors_without_losing_neighbours(spark):
    matrix = np.random.default_rng(5).integers(-99, 100, size=(900, 6)).astype(float)
    matrix[::3] = 99
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = VectorIndex.build(vectors_df, block_rows=128)
    assert (index.rows.count(), index._contenders(4).rows.count()) == (900, 605)
    result_df = index.search(vectors_df.where("vec_id < 60"), 4, confidence=1 - 1e-9)
    scores = matrix[:60] @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    top_k_ids = np.argsort(-scores, kind="stable")[:, :4]
    expected = [
        (query_id, rank + 1, vec_id)
        for (query_id, rank), vec_id in np.ndenumerate(top_k_ids)
    ]
    assert sorted(collect_values(result_df, "query_id", "rank", "vec_id")) == expected
