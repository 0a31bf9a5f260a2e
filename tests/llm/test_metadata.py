"""Tests that operators returning full rows preserve metadata columns of any type or name."""

import pytest
from pyspark.sql import DataFrame

from marginbook.llm.decontamination import drop_contaminated
from marginbook.llm.sharding import write_shards
from marginbook.llm.simhash import drop_near_duplicates
from tests.llm.support import make_documents_df, random_text

METADATA = {
    "`http.headers`": "map('id', doc_id)",
    "`raw ``json```": "parse_json(STRING(doc_id))",
    "crawls": "array(named_struct('tags', map('id', doc_id)))",
}


@pytest.fixture
def docs(spark) -> DataFrame:
    base_df = make_documents_df(
        spark,
        [(1, random_text(1)), (2, random_text(2)), (3, random_text(1)), (4, None)],
    )
    return base_df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in METADATA.items())
    )


def ids_with_intact_metadata(df: DataFrame) -> list[int]:
    metadata_ids_expr = (
        "array(`http.headers`.id, BIGINT(`raw ``json```), crawls[0].tags.id)"
    )
    intact_df = df.where(f"{metadata_ids_expr} = array_repeat(doc_id, 3)").select(
        "doc_id"
    )
    return sorted(doc_id for (doc_id,) in intact_df.collect())


def test_write_shards_preserves_metadata(spark, docs, target):
    write_shards(docs, target, 2)
    assert ids_with_intact_metadata(spark.read.parquet(target)) == [1, 2, 3, 4]


def test_deduplication_preserves_metadata_of_first_occurrence(docs):
    assert ids_with_intact_metadata(drop_near_duplicates(docs)) == [1, 2, 4]


def test_decontamination_preserves_metadata(docs):
    benchmark_df = docs.where("doc_id = 2").selectExpr("doc_id AS item_id", "text")
    assert ids_with_intact_metadata(drop_contaminated(docs, benchmark_df)) == [1, 3, 4]
