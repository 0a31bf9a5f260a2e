"""Read and write WARC archives as DataFrames of chunks, never loading a full record into memory.

A record consists of the rows sharing a ``record_id``. Chunk 0 holds the WARC header and any HTTP
header, and chunks 1 onward hold the payload. The reader and writer use the same representation, so
archives can be filtered with ordinary DataFrame operations and written back.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    isnull,
    lit,
    lpad,
    md5,
    posexplode,
    regexp_replace,
    sequence,
    struct,
    substring,
    to_json,
    translate,
    uuid,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marginbook.files import SharedPath
from marginbook.llm.texts import batch_by_size, to_record_batch, rows_in, text_bytes
from marginbook.operators.skew import join_salted
from marginbook.sinks import materialize

CHUNK_BYTES = 64 * 1024
ARCHIVE_BYTES = 256 << 20
BATCH_BYTES = 4 << 20
MAX_HEADER_BYTES = 16 << 20
GZIP_LEVEL = 3
RECORD_END = b"\r\n\r\n"
HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "chunk_number": pa.int64(),
        "is_last": pa.bool_(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "data": pa.binary(),
    }
)


class WarcError(ValueError):
    """Raised when an archive or a record's chunks are malformed or incomplete."""


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build one chunked WARC record for each row of ``pages`` (page_id, url, html).

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the lowest ``page_id``
    becomes the response and the rest become revisit records. Null IDs sort last and ties are broken
    arbitrarily. Smaller payloads are all responses, except for exact duplicate rows, which become
    revisits at any size. Null HTML becomes an empty payload and a null URL becomes ``about:blank``.
    Large payloads span more chunks, empty input returns no rows, and extra columns are ignored.
    """
    payloads = pages.select("page_id", "url", text_bytes("html").alias("payload"))
    payloads = payloads.withColumns(
        {"sha1": F.sha1("payload"), "size": F.length("payload")}
    )
    payloads = payloads.withColumn(
        "record_id", _uuid_urn(to_json(struct("page_id", "url", "sha1")))
    )
    records = _mark_revisits(payloads.drop("payload"), min_revisit_bytes)
    headers = records.select(
        "record_id", lit(0), _build_headers(captured_at or datetime.now(UTC))
    )
    # Payloads are partitioned by record rather than digest, so heavily duplicated pages don't
    # create hot keys. Revisit payloads have no chunk 0 under their ID, so the writer skips them.
    offsets = sequence(lit(1), greatest("size", lit(1)), lit(chunk_bytes))
    chunks = payloads.select(
        "record_id", "payload", posexplode(offsets).alias("index", "start")
    )
    data = substring("payload", col("start"), chunk_bytes).alias("data")
    return chunks.select(
        "record_id", (col("index") + 1).alias("chunk_number"), data
    ).union(headers)


def write_archives(
    chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Stream ``chunks`` (record_id, chunk_number, data) to archives, one gzip member per record.

    Returns the manifest (path, records, bytes), which is written to ``folder/_manifest`` once all
    archives are complete; a folder can be written only once. Task retries overwrite the same files.
    Duplicate chunks are written once. Chunks containing nulls and records without a chunk 0 are
    dropped. Raises `WarcError` if a record's size does not match its Content-Length.
    """
    spark = chunks.sparkSession
    prefix = f"{SharedPath(spark, folder).uri()}/{uuid4().hex[:12]}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _iter_records(rows_in(batches, "data"))
        for file_index, first_record in enumerate(records):
            path = (
                f"{prefix}-{TaskContext.get().partitionId():05}-{file_index:03}.warc.gz"
            )
            manifest_entry = _write_archive(
                path, chain([first_record], records), archive_bytes
            )
            yield pa.RecordBatch.from_pylist([manifest_entry])

    non_null = chunks.select("record_id", "chunk_number", "data").dropna()
    ordered = non_null.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_number"
    )
    manifest = ordered.mapInArrow(
        write_partition, "path string, records long, bytes long"
    )
    manifest.write.parquet(f"{folder}/_manifest/archives")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/_manifest/archives")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of each archive in a folder without reading file contents."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(folder).select("path")


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all records as chunks from the plain or gzipped archives in the ``path`` column.

    Each row has its record's ``headers``, keyed by lowercase name. ``payload_bytes`` and the base32
    SHA-1 ``payload_digest`` are cumulative through the current chunk, so on the ``is_last`` row
    they describe the full payload. Raises `WarcError` if an archive is corrupt.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path,) in rows_in(batches, "path"):
            rows = _read_archive(path, chunk_bytes)
            for batch in batch_by_size(rows, lambda row: len(row[-1]), BATCH_BYTES):
                yield to_record_batch(batch, CHUNK_SCHEMA)

    paths = archives.select("path").dropna()
    return paths.repartition(max(paths.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(CHUNK_SCHEMA)
    )


def archived_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record in the output of `read_chunks`.

    A revisit takes the size and digest of the response it ``refers_to``, or nulls if that response
    is missing from ``chunks``.
    """
    headers = col("headers")
    records = materialize(
        chunks.where("is_last").select(
            "record_id",
            headers["page-id"].try_cast("long").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            headers["warc-type"].alias("record_type"),
            headers["warc-refers-to"].alias("original_id"),
        )
    )
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS original_id",
        "payload_bytes",
        "payload_digest",
        "page_id AS refers_to",
    )
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = join_salted(revisits, originals, ["original_id"], "left")
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.drop("record_id", "original_id")


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each revisit a unique record ID and a reference to its ``original`` record."""
    dedup_key = when(col("size") >= min_revisit_bytes, col("sha1"))
    key_columns = {"likeness": coalesce(dedup_key, "record_id"), "row": uuid()}
    keyed = materialize(pages.withColumns(key_columns))
    precedence = struct(
        isnull("page_id").alias("last"), "page_id", "record_id", "url", "row"
    )
    originals = keyed.groupBy("likeness").agg(
        F.min(precedence).alias("first"), F.count("*").alias("n")
    )
    joined = join_salted(
        keyed, materialize(originals.where("n > 1")), ["likeness"], "left"
    )
    is_revisit = col("row") != col("first.row")
    return joined.withColumns(
        {
            "record_id": when(is_revisit, _uuid_urn(col("row"))).otherwise(
                col("record_id")
            ),
            "original": when(is_revisit, col("first")),
        }
    )


def _uuid_urn(name: Column) -> Column:
    """Build a record ID formatted as a name-based UUID URN."""
    pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(name), pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-character hex digest to base32, 40 bits at a time."""
    parts = (
        lpad(conv(sha1.substr(start, 10), 16, 32), 8, "0") for start in range(1, 41, 10)
    )
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return translate(concat(*parts), digits, alphabet)


def _build_headers(captured_at: datetime) -> Column:
    """Build the WARC and HTTP headers for a page's record."""

    def sanitize_uri(url_col: str) -> Column:
        """Strip control characters from the URL to prevent header injection."""
        return coalesce(
            regexp_replace(url_col, r"[\x00-\x1F\x7F]", ""), lit("about:blank")
        )

    date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    http_header = concat(lit(HTTP_HEADER), col("size").cast("string"), lit("\r\n\r\n"))
    is_revisit = col("original").isNotNull()
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": sanitize_uri("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": when(is_revisit, sanitize_uri("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header).cast(
        "binary"
    )


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI, whose path is not percent-encoded, to a filesystem and path."""
    scheme, authority, path = re.fullmatch(
        r"(?:(\w+):)?(?://([^/]*))?(.*)", uri
    ).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), path
    fs, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}"
    )
    return fs, root.rstrip("/") + path


def _iter_records(rows: Iterable[tuple]) -> Iterator[Iterator[bytes]]:
    """Group sorted chunk rows into records, yielding an iterator of validated chunks for each."""
    for _, chunks in groupby(rows, itemgetter(0)):
        unique_chunks = (
            next(duplicates) for _, duplicates in groupby(chunks, itemgetter(1))
        )
        _, chunk_number, first_chunk = next(unique_chunks)
        if chunk_number == 0:
            yield _iter_validated_chunks(first_chunk, map(itemgetter(2), unique_chunks))


def _iter_validated_chunks(
    header_chunk: bytes, payload: Iterable[bytes]
) -> Iterator[bytes]:
    header = _read_header(io.BytesIO(header_chunk), len(header_chunk))
    fields = _parse_header(header)
    remaining_bytes = len(header) + int(fields["content-length"])
    for data in chain([header_chunk], payload):
        remaining_bytes -= len(data)
        yield data
    if remaining_bytes:
        raise WarcError(
            f"the chunks of {fields['warc-record-id']} disagree with its length"
        )
    yield RECORD_END


def _write_archive(
    uri: str, records: Iterable[Iterable[bytes]], archive_bytes: int
) -> dict:
    """Write records to a temp file until it reaches ``archive_bytes``; rename it on completion."""
    fs, path = _resolve_uri(uri)
    temp_path = f"{path}.{uuid4().hex}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for record_count, record in enumerate(records, 1):
            compressor = zlib.compressobj(GZIP_LEVEL, wbits=zlib.MAX_WBITS | 16)
            for data in record:
                archive.write(compressor.compress(data))
            archive.write(compressor.flush())
            if (size := archive.tell()) >= archive_bytes:
                break
    fs.move(temp_path, path)
    return {"path": uri, "records": record_count, "bytes": size}


def _read_archive(uri: str, chunk_bytes: int) -> Iterator[tuple]:
    fs, path = _resolve_uri(uri)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), 1 << 20
    ) as reader:
        stream = (
            gzip.GzipFile(fileobj=reader)
            if reader.peek(2)[:2] == b"\x1f\x8b"
            else reader
        )
        try:
            while header := _read_header(stream, MAX_HEADER_BYTES):
                if header.strip():
                    yield from (
                        (uri, *row) for row in _read_record(stream, header, chunk_bytes)
                    )
        except (WarcError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise WarcError(f"{uri} is damaged: {error}") from error


def _read_record(stream: BinaryIO, header: bytes, chunk_bytes: int) -> Iterator[tuple]:
    fields = _parse_header(header)
    length = int(fields["content-length"])
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_header = (
        _read_header(stream, min(length, MAX_HEADER_BYTES)) if is_http else b""
    )
    data = header + http_header
    hasher = hashlib.sha1()
    bytes_read = 0
    size = length - len(http_header)
    for chunk_number in count():
        digest = base64.b32encode(hasher.digest()).decode()
        yield fields[
            "warc-record-id"
        ], fields, chunk_number, bytes_read == size, bytes_read, digest, data
        if bytes_read == size:
            return
        data = stream.read(min(chunk_bytes, size - bytes_read))
        if not data:
            raise WarcError(f"{fields['warc-record-id']} breaks off")
        hasher.update(data)
        bytes_read += len(data)


def _read_header(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the next blank line, consuming at most ``limit`` bytes."""
    lines = []
    while limit and (line := stream.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_header(header: bytes) -> dict[str, str]:
    """Parse fields keyed by lowercase name, unfolding lines and comma-joining repeated fields."""
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    version, *lines = unfolded.rstrip().split("\n")
    fields: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    has_length = fields.get("content-length", "").isdecimal()
    if not (version.startswith("WARC/") and has_length and "warc-record-id" in fields):
        raise WarcError(f"not a WARC header: {header[:80]!r}")
    return fields
