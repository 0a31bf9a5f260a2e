"""Queries that run the LLM operators on a data directory. Each takes ``(spark, data_dir)``."""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from marginbook.llm import bpe, decontamination, licenses, sharding, simhash, urls, warc
from marginbook.llm.neighbours import VectorIndex
from marginbook.llm.quality import QualityModel
from marginbook.llm.texts import text_bytes
from marginbook.llm.toxicity import ToxicityModel
from marginbook.sinks import output_folder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
NUM_SHARDS = 8
NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20
# The license report counts exact matches of these phrases.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
URL_RULES = (
    {"host": "org", "path": "/", "verdict": "allow"},
    {"host": "example.org", "path": "/es/", "verdict": "block"},
    {"host": "example.org", "path": "/en/1", "verdict": "block"},
    {"host": "com", "path": "/fr/", "verdict": "allow"},
    {"host": "com", "path": "/de/", "verdict": "block"},
)
# Words that mark a host as pornography, gambling, drug selling, spam or tracking.
BLOCKLIST_WORDS = (
    """adult escort porn xxx bets betting casino jackpot poker cialis pills viagra ads
    adserver malware spam warez""".split()
)
# Hostname tokens that rarely appear in prose.
HOST_WORDS = "www blog com net org edu gov info".split()


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout excluded from training; false for null."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def fit_quality(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the labelled documents, excluding the holdout set."""
    return QualityModel.fit(
        read(spark, data_dir, "documents"), _load_labels(spark, data_dir, "quality")
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding the holdout set."""
    return ToxicityModel.fit(
        read(spark, data_dir, "documents"), _load_labels(spark, data_dir, "toxic")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    score = fit_quality(spark, data_dir).score("text")
    return _predict(read(spark, data_dir, "documents"), score, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its predicted label."""
    score = fit_toxicity(spark, data_dir).score("text")
    return _predict(read(spark, data_dir, "documents"), score, TOXICITY_THRESHOLD)


def warc_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in ``target``, read them back and report their contents."""
    chunks = warc.build_page_chunks(read(spark, data_dir, "pages"))
    archives = warc.write_archives(chunks, output_folder(spark, target))
    return warc.archived_pages(warc.read_chunks(archives))


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ``ids``, token count and digests of the ids and decoded text."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = bpe.encode(
        docs, bpe.load_tokenizer(f"{resolved_dir}/{TOKENIZER_FILE}"), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests of both results."""
    return tokenized(read(spark, data_dir, "documents"), tokenizer_dir).drop("ids")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the match evidence."""
    docs, benchmark = (
        read(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices and its number of exact base phrase matches.

    ``score`` is the highest normalized edit similarity between a span and its phrase, or 0 if
    there are no spans.
    """

    def format_labels(spans: Column) -> Column:
        return array_join(array_sort(array_distinct(spans["label"])), ",")

    base_spans = F.filter(
        "spans", lambda span: (span["edits"] == 0) & span["phrase"].isin(*BASE_PHRASES)
    )
    similarities = transform(
        "spans", lambda span: 1 - span["edits"] / length(span["phrase"])
    )
    return licenses.find_notices(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        "spans",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    There are no labelled URLs, so naive Bayes trains on weak labels from blocklist words in hosts.
    """
    pages = read(spark, data_dir, "pages")
    tokenized_urls = urls.tokenize_urls(
        pages, urls.count_words(pages, added=BLOCKLIST_WORDS + HOST_WORDS)
    )
    scores = urls.score_addresses(
        tokenized_urls, urls.label_by_words(tokenized_urls, BLOCKLIST_WORDS)
    )
    return urls.classify_urls(
        pages, spark.createDataFrame(pa.Table.from_pylist(URL_RULES)), scores
    )


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum. Shards are balanced by byte size."""
    docs = read(spark, data_dir, "documents")
    with_checksum = docs.select(
        "doc_id", "text", crc32(text_bytes("text")).alias("text_crc32")
    )
    return sharding.assign_shards(
        with_checksum, NUM_SHARDS, keep=["text_crc32"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest neighbours by maximum inner product for every twentieth ``vec_id``."""
    vectors = read(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_ID_STRIDE == 0)
    return VectorIndex.build(vectors).search(queries, NUM_NEIGHBOURS)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def _load_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    labels = read(spark, data_dir, "labels").where(~is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
