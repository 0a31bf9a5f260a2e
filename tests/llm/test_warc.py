"""Tests for writing and reading WARC archives. The pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import tracemalloc
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from marginbook.llm import queries, warc
from marginbook.llm.crosscheck import ARCHIVED_PAGES_SQL
from tests.llm.support import make_pages_df, random_text, run_sql
from tests.support import assert_same_rows, collect_values

URL = "https://example.org/"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_resource_record(payload: bytes) -> bytes:
    header = "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nNote: one\r\n two\r\n"
    return (
        f"{header}Content-Length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def round_trip(spark, rows, output_dir, **options):
    archives = warc.write_archives(
        warc.build_page_chunks(make_pages_df(spark, rows), **options), output_dir
    )
    return warc.archived_pages(warc.read_chunks(archives))


def test_sample_round_trip_matches_reference_sql(spark, sample_dir):
    expected = run_sql(ARCHIVED_PAGES_SQL, sample_dir)
    assert_same_rows(queries.warc_round_trip(spark, sample_dir), expected)


def test_edge_case_pages_produce_one_record_each(spark, target):
    injected = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [(3, URL, "same"), (2, None, "same"), (2, None, "same"), (None, URL, "same")]
    rows += [(5, URL, None), (4, URL, ""), (6, f"{URL}\r\nWARC-Type: forged", injected)]
    result = round_trip(spark, rows, target, chunk_bytes=3)
    assert collect_values(result, *result.columns) == [
        (2, 4, digest(b"same"), "response", None),
        (2, 4, digest(b"same"), "revisit", 2),
        (3, 4, digest(b"same"), "revisit", 2),
        (4, 0, digest(b""), "response", None),
        (5, 0, digest(b""), "revisit", 4),
        (6, len(injected) + 1, digest(injected.encode()), "response", None),
        (None, 4, digest(b"same"), "revisit", 2),
    ]


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, target):
    rows = [(1, URL, "tiny"), (2, URL, "tiny"), (3, URL, "large"), (4, URL, "large")]
    result = round_trip(spark, rows, target, min_revisit_bytes=5)
    assert collect_values(result, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]


def test_empty_input_produces_no_archives(spark, target):
    assert round_trip(spark, [], target).count() == 0


def test_large_payload_is_read_in_chunks_with_running_digests(spark, target):
    payload = random_text(1, 200_000).encode()
    page = make_pages_df(spark, [(1, URL, payload.decode())])
    archives = warc.write_archives(warc.build_page_chunks(page), target)
    header_chunk, *chunks = (
        warc.read_chunks(archives, 100_000).orderBy("chunk_number").collect()
    )
    assert header_chunk.data.startswith(b"WARC/1.1\r\n")
    assert header_chunk.headers["warc-payload-digest"] == f"sha1:{digest(payload)}"
    assert b"".join(chunk.data for chunk in chunks) == payload
    assert [chunk.is_last for chunk in chunks] == [False] * 9 + [True]
    for chunk_number, chunk in enumerate(chunks, 1):
        assert chunk.payload_bytes == chunk_number * 100_000
        assert chunk.payload_digest == digest(payload[: chunk.payload_bytes])


def test_reader_peak_memory_is_well_below_record_size(tmp_path):
    path = tmp_path / "large.warc.gz"
    path.write_bytes(gzip.compress(make_resource_record(b"x" * 50_000_000), 1))
    tracemalloc.start()
    bytes_read = sum(
        len(row[-1]) for row in warc._read_archive(str(path), warc.CHUNK_BYTES)
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read > 50_000_000 > 10 * peak_memory


def test_archives_roll_over_and_can_be_filtered_and_rewritten(spark, tmp_path):
    source_dir = str(tmp_path / "all pages")
    filtered_dir = str(tmp_path / "some")
    chunks = warc.build_page_chunks(
        make_pages_df(spark, [(n, URL, random_text(n)) for n in range(12)])
    )
    manifest = warc.write_archives(chunks, source_dir, archive_bytes=1).collect()
    assert [row.records for row in manifest] == [1] * 12
    for path in Path(source_dir).glob("*.warc.gz"):
        assert gzip.decompress(path.read_bytes()).endswith(b".\r\n\r\n")
    filtered = warc.read_chunks(warc.list_archives(spark, source_dir), 100).where(
        "headers['page-id'] < 2"
    )
    result = warc.archived_pages(
        warc.read_chunks(warc.write_archives(filtered, filtered_dir))
    )
    expected = [(n, digest(random_text(n).encode())) for n in range(2)]
    assert collect_values(result, "page_id", "payload_digest") == expected


def test_reads_uncompressed_third_party_archives(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(make_resource_record(b"\x00\xff"))
    chunks = warc.read_chunks(warc.list_archives(spark, str(tmp_path)))
    (last_chunk,) = chunks.where("is_last").collect()
    assert (last_chunk.data, last_chunk.headers["note"]) == (b"\x00\xff", "one two")


@pytest.mark.parametrize(
    "content",
    [
        make_resource_record(b"payload")[:-8],
        gzip.compress(make_resource_record(b"payload"))[:-12],
        b"no\r\n\r\n",
    ],
)
def test_corrupt_archive_raises_warc_error(tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(warc.WarcError, match="damaged"):
        list(warc._read_archive(str(tmp_path / "damaged.warc"), 4))


def test_write_rejects_record_with_missing_chunk(spark, target):
    chunks = warc.build_page_chunks(
        make_pages_df(spark, [(1, URL, "abcdef")]), chunk_bytes=2
    )
    with pytest.raises(PythonException, match="disagree with its length"):
        warc.write_archives(chunks.where("chunk_number != 2"), target)
    assert not list(Path(target).glob("*.warc.gz"))
