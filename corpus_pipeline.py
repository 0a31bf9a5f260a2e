"""Pipeline that filters, deduplicates and tokenizes raw documents into a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the source tables.
The first four filter the rows of ``docs`` and preserve all columns, regardless of their names. Null
text is treated as empty, a null id does not cause a row to be dropped, and empty input produces
empty output. The classifiers are trained on the labelled documents in ``sf_dir``, so their
predictions don't depend on earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession

from marginbook.llm import decontamination, queries, simhash
from marginbook.sinks import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the quality threshold. Duplicate rows get the same result."""
    return docs.where(
        queries.fit_quality(spark, sf_dir).score("text") >= queries.QUALITY_THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Duplicate rows get the same result."""
    return docs.where(
        queries.fit_toxicity(spark, sf_dir).score("text") < queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated_docs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    Empty text produces no tokens.
    """
    return queries.tokenized(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated_docs),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result in the shared directory."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
