"""Tests that the operators that split large groups match brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lead, spark_partition_id, struct

from marginbook.operators.components import connected_components
from marginbook.operators.neighbours import build_forest_cells, nearest_neighbours
from marginbook.operators.ordering import RangePartitionedGroups, top_n_per_group
from marginbook.operators.skew import join_salted
from marginbook.operators.spelling import match_within_one_edit
from tests.support import (
    NO_BROADCASTS,
    collect_by_key,
    physical_plan,
    collect_rows,
    override_settings,
    collect_values,
)

# Stop AQE from coalescing the partitions of small test data, which would leave nothing to split.
MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_df(spark):
    return spark.range(600).selectExpr(
        "IF(id % 3 = 0, id % 40, 17) AS key", "id AS time", "nullif(id % 5, 0) AS value"
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_range_partitioned_windows_match_native_windows(spark, keys):
    df = make_skewed_df(spark)
    window = Window.partitionBy(keys).orderBy("time")
    predicate = expr("time NOT BETWEEN 150 AND 450")
    expected_df = (
        df.withColumn("previous", lag(struct("value")).over(window))
        .where(predicate)
        .withColumn("following", lead(struct("value")).over(window))
        .withColumn("total", F.sum("time").over(window))
    )
    with override_settings(spark, MANY_PARTITIONS):
        groups = RangePartitionedGroups.of(df, keys, ["time"])
        assert len(groups.rows.inputFiles()) == 8
        groups = groups.with_previous("previous", "value").where(predicate)
        groups = groups.with_next("following", "value").with_running_total(
            "total", col("time")
        )
        assert sorted(groups.rows.select(expected_df.columns).collect()) == sorted(
            expected_df.collect()
        )


def test_salted_join_distributes_hot_keys_and_preserves_rows(spark):
    df = spark.range(900).selectExpr("IF(id % 3 = 0, id, NULL) AS key", "id")
    lookup_df = spark.sql(
        "VALUES (NULL, 'hot'), (3L, 'cold'), (4L, 'unused') AS lookup(key, name)"
    )
    with override_settings(
        spark, NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = join_salted(df, lookup_df, ["key"], "left")
        actual = collect_rows(joined_df.withColumn("task", spark_partition_id()))
    assert Counter(row["name"] for row in actual) == {"hot": 600, "cold": 1, None: 299}
    assert len({row["task"] for row in actual if row["name"] == "hot"}) > 2


def test_salted_join_supports_arbitrary_column_types_and_names(spark):
    df = spark.range(90).selectExpr(
        "1 AS key",
        "named_struct('row.id', id, 'tags', map('n', id)) AS `in.``quotes```",
        "array(map('n', id)) AS maps",
        "parse_json(STRING(id)) AS loose",
    )
    lookup_df = spark.sql("VALUES (1, 'hot') AS lookup(key, name)")
    with override_settings(
        spark, NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = join_salted(df, lookup_df, ["key"])
        actual = joined_df.selectExpr(
            "maps[0].n", "INT(loose)", "spark_partition_id()"
        ).collect()
    assert joined_df.dtypes == [*df.dtypes, ("name", "string")]
    assert sorted(row[:2] for row in actual) == [(i, i) for i in range(90)]
    assert len({partition_id for *_, partition_id in actual}) > 2


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = top_n_per_group(make_skewed_df(spark), ["key"], [desc("time")], 2)
    assert collect_values(top_df.where("key = 17"), "place", "time") == [
        (1, 599),
        (2, 598),
    ]
    assert top_df.count() == 80
    assert "2, Partial" in physical_plan(top_df)


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(1)
    chain = rng.sample([f"c{i}" for i in range(300)], k=300)
    edges = [*zip(chain, chain[1:]), *(("hub", f"h{i}") for i in range(200))]
    edges += [
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("x", "y"),
        ("", "é"),
        ("s", "s"),
        (None, "x"),
    ]
    rng.shuffle(edges)
    expected = dict.fromkeys(chain, "c0") | {f"h{i}": "h0" for i in range(200)}
    expected |= {"hub": "h0", "x": "x", "y": "x", "z": "x", "": "", "é": ""}
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        components_df = connected_components(
            spark.createDataFrame(edges, "a string, b string"), "a", "b"
        )
    assert collect_values(components_df, "node", "component") == sorted(
        expected.items()
    )


@pytest.mark.parametrize(("cell_size", "recall"), [(40, 0.9), (150, 0.95), (5000, 1)])
def test_nearest_neighbours_meets_recall_threshold(spark, cell_size, recall):
    rng = np.random.default_rng(3)
    vectors = rng.random((900, 5)) * (rng.random((900, 5)) < 0.7)
    vectors[:, 0] += 0.01
    vectors[:300] = vectors[0] * rng.integers(1, 4, (300, 1))
    groups = np.array(["large"] * 800 + ["middling"] * 96 + ["three"] * 3 + ["alone"])
    points_pdf = pd.DataFrame(
        {"group": groups, "id": map(str, range(900)), "vector": vectors.tolist()}
    )
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        actual = collect_rows(
            nearest_neighbours(spark.createDataFrame(points_pdf), 5, 5, cell_size)
        )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours, hits = defaultdict(list), 0
    for row in sorted(actual, key=lambda row: row["place"]):
        point = int(row["id"])
        neighbour = int(row["neighbour"])
        assert row["similarity"] == pytest.approx(
            unit_vectors[point] @ unit_vectors[neighbour]
        )
        neighbours[point].append(neighbour)
    for point, group in enumerate(groups):
        candidates = set(np.flatnonzero(groups == group)) - {point}
        top_similarities = np.sort(
            unit_vectors[list(candidates)] @ unit_vectors[point]
        )[::-1][:5]
        assert len(set(neighbours[point]) & candidates) == len(neighbours[point])
        hits += sum(
            unit_vectors[neighbours[point]] @ unit_vectors[point]
            >= top_similarities.min(initial=1) - 1e-8
        )
    assert hits >= recall * len(actual)


def test_large_group_maintains_recall_at_constant_cost_per_point(spark):
    vectors = np.random.default_rng(4).random((16_000, 9))
    ids = [f"{i:05}" for i in range(len(vectors))]
    points_pdf = pd.DataFrame({"group": 0, "id": ids, "vector": vectors.tolist()})
    points_df = spark.createDataFrame(points_pdf)

    def count_comparisons(df):
        return (
            build_forest_cells(df, 9, 400)
            .count()
            .selectExpr("sum(count * count)")
            .first()[0]
        )

    assert count_comparisons(points_df) < 20 * count_comparisons(
        points_df.where("id < '01000'")
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    fifth_best = np.sort(unit_vectors[:500] @ unit_vectors.T)[:, -6]
    neighbours_df = nearest_neighbours(points_df, 9, 5, 400)
    actual = collect_values(neighbours_df.where("id < '00500'"), "id", "similarity")
    assert (
        sum(cosine >= fifth_best[int(point)] - 1e-9 for point, cosine in actual)
        >= 0.9 * 2500
    )


def test_finds_all_matches_within_edit_distance_one(spark):
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in itertools.product("aя😀", repeat=size)
    ]
    texts += ["ab" * 300, "ab" * 299 + "b"]
    candidates = random.Random(2).choices(texts, k=50) + ["", "a", texts[-2]]

    def make_forms_df(forms):
        rows = [(f"{i:03}", form) for i, form in enumerate(forms)]
        return spark.createDataFrame(rows, ["name", "form"])

    def generate_deletions(text):
        return [text[:i] + text[i + 1 :] for i in range(len(text))]

    def distance(left, right):
        if len(left) == len(right):
            return sum(a != b for a, b in zip(left, right))
        return (
            1
            if left in generate_deletions(right) or right in generate_deletions(left)
            else 2
        )

    matches = collect_by_key(
        match_within_one_edit(make_forms_df(texts), make_forms_df(candidates)), "name"
    )
    assert len(matches) == len(texts)
    for name, row in matches.items():
        form = texts[int(name)]
        distances = [
            distance(form, candidate) if form and candidate else 2
            for candidate in candidates
        ]
        min_distance = min(distances)
        expected = (
            f"{distances.index(min_distance):03}",
            min_distance,
            distances.count(min_distance),
        )
        assert (row["match"], row["distance"], row["candidates"]) == (
            expected if min_distance <= 1 else (None, None, 0)
        )
