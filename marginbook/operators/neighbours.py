"""Approximate nearest neighbours by cosine similarity for low-dimensional vectors.

Each tree in a small forest randomly rotates the vectors and splits oversized cells at the quartiles
of their highest-variance axis until all are within the size limit. Each point is then compared
exactly with the others in its cell of each tree, which takes at most ``NUM_TREES * cell_size``
comparisons regardless of group size. Neighbours separated by a split in one tree usually share a
cell in another. Results are exact for groups that fit in a single cell.
"""

import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_size,
    coalesce,
    col,
    count,
    desc,
    from_json,
    get,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    struct,
    transform,
    var_pop,
    xxhash64,
    zip_with,
)

from marginbook.operators.ordering import top_n_per_group
from marginbook.operators.skew import join_skewed
from marginbook.sinks import materialize

CELL_SIZE = 2048
NUM_TREES = 8

_CELL_KEY = ["group", "tree", "cell"]
_ROOT_CELL = 1
_SPLIT_QUANTILES = [0.25, 0.5, 0.75]
_NUM_CHILDREN = len(_SPLIT_QUANTILES) + 1
# Bound on the offset added to each point during splits, so identical points can be separated.
_JITTER = 1e-9


def nearest_neighbours(
    points: DataFrame, dimensions: int, k: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find each point's approximate ``k`` nearest neighbours in its group by cosine similarity.

    ``points`` must have a non-null ``group``, a unique string ``id`` and a non-zero ``vector``. The
    result has ``group``, ``id``, ``neighbour``, ``similarity`` and the 1-based rank ``place``.
    """

    def search_cell(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("id")
        vectors = np.stack(cell["vector"])
        num_neighbours = min(k, len(cell) - 1)
        similarities = vectors @ vectors.T
        np.fill_diagonal(similarities, -np.inf)
        col_idx = np.argpartition(-similarities, num_neighbours, axis=1)[
            :, :num_neighbours
        ].ravel()
        row_idx = np.repeat(np.arange(len(cell)), num_neighbours)
        neighbours = {
            "neighbour": cell["id"].to_numpy()[col_idx],
            "similarity": similarities[row_idx, col_idx],
        }
        return cell[["group", "id"]].iloc[row_idx].assign(**neighbours)

    group_type = points.schema["group"].dataType.simpleString()
    schema = f"group {group_type}, id string, neighbour string, similarity double"
    candidates = build_forest_cells(points, dimensions, cell_size).applyInPandas(
        search_cell, schema
    )
    pairs = candidates.groupBy("group", "id", "neighbour").agg(
        F.max("similarity").alias("similarity")
    )
    return top_n_per_group(pairs, ["group", "id"], [desc("similarity"), "neighbour"], k)


def build_forest_cells(
    points: DataFrame, dimensions: int, cell_size: int = CELL_SIZE
) -> GroupedData:
    """Normalize the vectors, apply each tree's random rotation and group the points by cell."""
    rotations, _ = np.linalg.qr(
        np.random.default_rng(0).normal(size=(NUM_TREES, dimensions, dimensions))
    )

    def project_onto(axis: Column) -> Column:
        return _dot(axis, col("vector")) / col("length")

    rotations_col = from_json(
        lit(json.dumps(rotations.tolist())), "array<array<array<double>>>"
    )
    rotated = (
        points.withColumn("length", sqrt(_dot(col("vector"), col("vector"))))
        .select("*", posexplode(rotations_col).alias("tree", "turn"))
        .select(
            "group",
            "tree",
            lit(_ROOT_CELL).cast("bigint").alias("cell"),
            "id",
            transform("turn", project_onto).alias("vector"),
            (xxhash64("id") * (_JITTER / 2**63)).alias("jitter"),
        )
    )
    return _split_into_cells(rotated, dimensions, cell_size).groupBy(_CELL_KEY)


def _split_into_cells(points: DataFrame, dimensions: int, cell_size: int) -> DataFrame:
    """Assign points to leaf cells by splitting until no cell exceeds ``cell_size``.

    Cell statistics come from aggregates, so no task has to hold a whole cell. While cells are large
    there are few of them, and Spark broadcasts their splits; once there are many, each is small.
    """

    def compute_axis_stats(axis: int) -> Column:
        coordinate = _jittered_coordinate(lit(axis))
        thresholds = percentile_approx(coordinate, _SPLIT_QUANTILES, accuracy=200)
        return struct(
            var_pop(coordinate), lit(axis).alias("axis"), thresholds.alias("cuts")
        )

    best_split = array_max(array(*map(compute_axis_stats, range(dimensions)))).alias(
        "widest"
    )
    child_index = array_size(
        F.filter(
            "cuts", lambda threshold: threshold < _jittered_coordinate(col("axis"))
        )
    )
    while True:
        points = materialize(points)
        if points.groupBy(_CELL_KEY).count().where(col("count") > cell_size).isEmpty():
            return points
        cell_stats = points.groupBy(_CELL_KEY).agg(count("*").alias("size"), best_split)
        oversized_cells = cell_stats.where(col("size") > cell_size)
        splits = materialize(
            oversized_cells.select(*_CELL_KEY, "widest.axis", "widest.cuts")
        )
        with_splits = join_skewed(points, splits, _CELL_KEY, "left")
        points = with_splits.withColumn("cell", _child_cell(child_index)).drop(
            "axis", "cuts"
        )


def _jittered_coordinate(axis: Column) -> Column:
    return get("vector", axis) + col("jitter")


def _child_cell(child_index: Column) -> Column:
    """Return the child cell ID, or the current cell ID if the cell was not split."""
    return coalesce(col("cell") * _NUM_CHILDREN + child_index, "cell")


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
