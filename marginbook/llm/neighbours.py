"""Approximate maximum inner product search using random projections and a kd-tree.

The upper levels of the tree partition the projected space into regions. Each region is split into
blocks of bounded size, and each task builds the lower levels for its block; see `projections`. A
query first probes one block of its own region. A chi-square test then determines which regions may
still contain a better match, and only their blocks are probed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from marginbook.llm.projections import (
    VectorBlock,
    KdTree,
    Projection,
    chi_square_quantile,
)
from marginbook.operators.ordering import top_n_per_group
from marginbook.operators.skew import join_skewed
from marginbook.sinks import materialize

BLOCK_ROWS = 8192
QUERIES_PER_TASK = 1024
SAMPLE_ROWS_PER_REGION = 16


@dataclass(frozen=True)
class VectorIndex:
    """An index of all valid vectors, each stored with its ``region``."""

    rows: DataFrame
    projection: Projection
    regions: KdTree
    block_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        projected_dims: int = 16,
        block_rows: int = BLOCK_ROWS,
        sample_rows: int = 16_384,
        seed: int = 7,
    ) -> Self:
        """Index ``vectors`` (vec_id, embedding), projected to ``projected_dims`` dimensions.

        The regions are fitted on at most ``sample_rows`` vectors. Rows with a null id are dropped,
        as are vectors that are null, zero, contain a null or non-finite component, or don't have
        the most common dimensionality. Rows are deduplicated by id, keeping the smallest vector. An
        empty table produces an index that returns no results. Other columns are ignored.
        """
        valid_vectors = materialize(_filter_valid_vectors(vectors))
        dimension_stats = valid_vectors.groupBy(size("vector").alias("size")).agg(
            count("*").alias("count"), F.max("length")
        )
        most_common = dimension_stats.orderBy(desc("count"), "size").first()
        input_dims, row_count, max_norm = most_common or (1, 0, 1.0)
        valid_vectors = valid_vectors.where(size("vector") == input_dims).drop("length")
        projection = Projection.draw(input_dims, projected_dims, max_norm, seed)
        sample = valid_vectors.orderBy(xxhash64("id")).limit(sample_rows).toArrow()
        num_leaves = min(
            math.ceil(row_count / block_rows), sample_rows // SAMPLE_ROWS_PER_REGION
        )
        regions = KdTree.fit(
            projection.of_vectors(_to_matrix(sample["vector"], projection)), num_leaves
        )

        @arrow_udf("long")
        def assign_region(batch: pa.Array) -> pa.Array:
            return pa.array(
                regions.leaf_of(projection.of_vectors(_to_matrix(batch, projection)))
            )

        rows = materialize(valid_vectors.withColumn("region", assign_region("vector")))
        return cls(rows, projection, regions, block_rows)

    @cached_property
    def blocks(self) -> list[int]:
        """The number of blocks in each region."""
        return _count_partitions_per_region(
            self.rows, len(self.regions), self.block_rows
        )

    def search(self, queries: DataFrame, k: int, confidence: float = 0.98) -> DataFrame:
        """Find the top ``k`` vectors by inner product for each of ``queries`` (vec_id, embedding).

        Each true neighbour is found with probability at least ``confidence``. Returns ``query_id``,
        a one-based ``rank``, ``vec_id`` and the exact ``score``; ties go to the smaller id. A query
        never matches its own id, and returns all other vectors if there are fewer than ``k``.
        Queries that fail the index's vector validation return no rows.
        """
        if k < 1 or not 0 < confidence < 1:
            raise ValueError("count must be positive and confidence between 0 and 1")
        return self._contenders(k)._search(queries, k, confidence)

    def _contenders(self, k: int) -> Self:
        """Return an index without the duplicate vectors that can't be in any query's top ``k``.

        Identical vectors tie, and ties go to the smaller id. Only the first ``k`` + 1 duplicates
        therefore need to be scored; the extra one allows for the query itself being among them.
        """
        digest = struct(*(xxhash64(lit(salt), "vector").alias(salt) for salt in "ab"))
        rows = self.rows.withColumn("digest", digest)
        smallest_ids = top_n_per_group(
            rows.select("digest", "id"), ["digest"], ["id"], k + 1
        )
        cutoff_ids = materialize(
            smallest_ids.where(col("place") > k).selectExpr("digest", "id AS last")
        )
        candidates = join_skewed(rows, cutoff_ids, ["digest"], "left").where(
            "(id > last) IS NOT TRUE"
        )
        return replace(self, rows=candidates.select(self.rows.columns))

    def _search(self, queries: DataFrame, k: int, confidence: float) -> DataFrame:
        projection = self.projection
        regions = self.regions
        quantile = chi_square_quantile(projection.matrix.shape[1], confidence)

        @arrow_udf("long")
        def assign_query_region(batch: pa.Array) -> pa.Array:
            return pa.array(
                regions.leaf_of(projection.of_queries(_to_matrix(batch, projection)))
            )

        @arrow_udf("array<long>")
        def find_candidate_regions(batch: pa.Array, min_scores: pa.Array) -> pa.Array:
            def select_regions(query: np.ndarray, min_score: float) -> np.ndarray:
                region_distances = regions.gaps(projection.of_queries(query))
                return np.flatnonzero(
                    region_distances <= quantile * projection.distance(query, min_score)
                )

            region_lists = map(
                select_regions, _to_matrix(batch, projection), min_scores.to_pylist()
            )
            return pa.array(region_lists, pa.list_(pa.int64()))

        valid_queries = _filter_valid_vectors(queries).where(
            size("vector") == len(projection.matrix) - 1
        )
        valid_queries = materialize(
            valid_queries.select(
                "id", "vector", assign_query_region("vector").alias("home")
            )
        )
        no_threshold = lit(-math.inf)
        initial_queries = valid_queries.withColumns(
            {"region": col("home"), "floor": no_threshold}
        )
        initial_probes = initial_queries.withColumn(
            "block", _salted_partition(self.blocks)
        )
        initial_matches = materialize(self._visit(initial_probes, k, quantile))

        thresholds = initial_matches.groupBy(col("query_id").alias("id")).agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        with_thresholds = valid_queries.join(thresholds, "id", "left").withColumn(
            "floor", coalesce("floor", no_threshold)
        )
        routed = materialize(
            with_thresholds.withColumn(
                "region", find_candidate_regions("vector", "floor")
            )
        )
        probes = routed.withColumn("region", explode("region"))
        probes = probes.withColumn("block", _explode_partitions(self.blocks))
        already_probed = (col("region") == col("home")) & (
            col("block") == _salted_partition(self.blocks)
        )
        matches = initial_matches.union(
            self._visit(probes.where(~already_probed), k, quantile)
        )
        top_k = top_n_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
        return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")

    def _visit(self, probes: DataFrame, k: int, quantile: float) -> DataFrame:
        """Search the probed blocks, salting a hot block's queries into shards of one task each."""
        projection = self.projection

        def search_cogroup(queries: pa.Table, vectors: pa.Table) -> pa.Table:
            empty_result = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
            column_chunks = zip(
                empty_result, *_search_block(queries, vectors, projection, k, quantile)
            )
            return pa.table(
                [*map(np.concatenate, column_chunks)], ["query_id", "vec_id", "score"]
            )

        task_counts = _count_partitions_per_region(
            probes, len(self.regions), QUERIES_PER_TASK
        )
        shard_counts = [
            math.ceil(num_tasks / num_blocks)
            for num_tasks, num_blocks in zip(task_counts, self.blocks)
        ]
        group_keys = "region", "block", "party"
        queries = probes.withColumn(
            "party", _salted_partition(shard_counts, salt=1)
        ).groupBy(*group_keys)
        vectors = self.rows.withColumn("block", _salted_partition(self.blocks))
        vectors = vectors.withColumn(
            "party", _explode_partitions(shard_counts)
        ).groupBy(*group_keys)
        schema = "query_id long, vec_id long, score double"
        return queries.cogroup(vectors).applyInArrow(search_cogroup, schema)


def _search_block(
    queries: pa.Table,
    vectors: pa.Table,
    projection: Projection,
    k: int,
    quantile: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    if not (len(queries) and len(vectors)):
        return
    vectors = vectors.sort_by("id")
    block = VectorBlock(
        vectors["id"].to_numpy(), _to_matrix(vectors["vector"], projection), projection
    )
    query_ids = queries["id"].to_pylist()
    min_scores = queries["floor"].to_pylist()
    for query_id, query, min_score in zip(
        query_ids, _to_matrix(queries["vector"], projection), min_scores
    ):
        neighbour_ids, scores = block.search(query_id, query, k, quantile, min_score)
        yield np.full(len(neighbour_ids), query_id, np.int64), neighbour_ids, scores


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one ``vector`` per ``id``, keeping only those with a finite, non-zero norm (``length``).

    Single-precision vectors are stored and shuffled as floats, and widened only for arithmetic.
    """
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    norm = sqrt(
        expr("aggregate(vector, 0D, (total, x) -> total + DOUBLE(x) * DOUBLE(x))")
    )
    rows = vectors.select(
        col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )
    rows = rows.where(col("id").isNotNull() & (norm > 0) & (norm < math.inf))
    return (
        rows.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("length", norm)
    )


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, projection: Projection
) -> np.ndarray:
    flat = pa.chunked_array(vectors).combine_chunks().flatten()
    return np.asarray(flat, np.float64).reshape(
        len(vectors), len(projection.matrix) - 1
    )


def _count_partitions_per_region(
    df: DataFrame, num_regions: int, rows_per_partition: int
) -> list[int]:
    """Return the number of partitions needed for each region's rows.

    Collecting to the driver is safe because the number of regions is bounded.
    """
    row_counts = dict(df.groupBy("region").count().collect())
    return [
        math.ceil(row_counts.get(region, 1) / rows_per_partition)
        for region in range(num_regions)
    ]


def _region_partition_count(partition_counts: list[int]) -> Column:
    return lit(partition_counts)[col("region").cast("int")]


def _salted_partition(partition_counts: list[int], salt: int = 0) -> Column:
    """Hash-partition rows within their region by id, so even duplicate vectors are spread out."""
    return pmod(F.hash("id", lit(salt)), _region_partition_count(partition_counts))


def _explode_partitions(partition_counts: list[int]) -> Column:
    return explode(sequence(lit(0), _region_partition_count(partition_counts) - 1))
