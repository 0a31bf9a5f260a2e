"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
VOCABULARY = [first + second for first in SYLLABLES for second in SYLLABLES]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """label score size draw count group first whole row document tokens template hash chunk
    fingerprint host path rule verdict payload record_id sha1 id vector region shard""".split()


def random_text(seed: int, words: int = 120) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words)) + "."


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a multi-partition DataFrame from rows and the given column types."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def make_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (page_id, url, html) DataFrame with extra columns to expose name collisions."""
    base_df = table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    return with_conflicting_columns(base_df)


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, a duplicate row and a duplicate ID."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, random_text(4)),
        (None, None),
        (5, random_text(5)),
        (5, random_text(5)),
        (6, random_text(6)),
        (6, random_text(7)),
        (8, random_text(8, 300_000)),
        (9, "x" * 20_000),
        (10, "Ünï çödé İ 漢字\u00a0🙂 \x00 end"),
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings", "labels", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
