"""Data skew tests: a hot key with a third of all rows is split across tasks without row loss."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from marginbook.llm import queries, sharding
from tests.llm.support import random_text
from tests.support import NO_BROADCASTS, override_settings

ROW_COUNT = 9000
# Disable adaptive query execution so only the operators' own skew handling can split a key.
MANY_TASKS = NO_BROADCASTS | {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    """Write skewed documents and pages tables in which every third row has the same content."""
    data_dir = tmp_path_factory.mktemp("hot")
    content_expr = "sha1(STRING(IF(id % 3 = 0, 0, id)))"
    ids_df = spark.range(ROW_COUNT, numPartitions=8)
    near_duplicate_expr = f"'{random_text(1, 2000)}' || id"
    docs_df = ids_df.selectExpr(
        "id AS doc_id",
        f"IF(id % 300 = 1, {near_duplicate_expr}, {content_expr}) AS text",
    )
    pages_df = ids_df.selectExpr(
        "id AS page_id", f"'x://a.org/' || {content_expr} url", f"{content_expr} html"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    pages_df.write.parquet(f"{data_dir}/pages.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "is_hot"),
    [
        (queries.simhash_components, lambda row: row.component_id == 0),
        (queries.warc_round_trip, lambda row: 0 in (row.page_id, row.refers_to)),
        (queries.url_verdicts, lambda row: row.path.startswith("/b6589fc6")),
    ],
    ids=["fingerprint", "payload", "url"],
)
def test_hot_join_key_is_split_across_tasks(spark, hot_dir, query, is_hot):
    with override_settings(spark, MANY_TASKS):
        rows = query(spark, hot_dir).withColumn("task", spark_partition_id()).collect()
    hot_rows_per_task = Counter(row.task for row in rows if is_hot(row))
    assert (len(rows), hot_rows_per_task.total()) == (ROW_COUNT, ROW_COUNT // 3)
    assert max(hot_rows_per_task.values()) < hot_rows_per_task.total() / 2


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark, hot_dir):
    docs_df = queries.read(spark, hot_dir, "documents").withColumn(
        "doc_id", col("doc_id") % 3
    )
    with override_settings(spark, MANY_TASKS):
        sharded_df = sharding.assign_shards(docs_df, 1).withColumn(
            "task", spark_partition_id()
        )
        rows = sharded_df.collect()
    assert sorted(row.slot for row in rows) == list(range(ROW_COUNT))
    assert len({row.task for row in rows if row.doc_id == 0}) > 1
