"""Tests that encoding with chunk deduplication exactly matches tokenizing the full text."""

import hashlib
import os
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.normalizers import Strip

from marginbook.llm import bpe, queries
from marginbook.llm.chunking import Chunks, find_duplicate_chunks
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    random_text,
    run_sql,
    table,
)
from tests.support import collect_by_key

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    "the",
    "rewritten",
    "'s",
    "'",
    "l",
    "e",
    "\u0301",
    "İ",
    "Σ",
    "12",
    "?!",
    "漢",
    "🙂",
]
EDGE_CASE_FRAGMENTS += [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\x1c",
    "<|endoftext|>",
    "<|",
    "\u1100",
    "\u1161",
]


@cache
def load_test_tokenizer(file: str) -> Tokenizer:
    return bpe.load_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{file}")


def encode_token_ids(file: str, text: str | None) -> list[int]:
    return load_test_tokenizer(file).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=20, max_size=90),
    st.lists(st.integers(0, 999)),
)
def test_merged_parts_match_full_encoding_for_any_split(file, fragments, offsets):
    text = "".join(fragments)
    boundaries = sorted({0, len(text), *(offset % len(text) for offset in offsets)})
    parts = [text[start:stop] for start, stop in pairwise(boundaries)]
    encoder = bpe.WordEncoder(load_test_tokenizer(file))
    cached_encodings = [
        encoder.encode_afresh(part) if len(part) % 3 else None for part in parts
    ]
    assert bpe.merge_encoded_parts(
        encoder, parts, cached_encodings
    ) == encoder.encode_afresh(text)


def test_reencodes_only_boundaries_of_cached_parts():
    parts = [random_text(seed, 200)[:-2] for seed in range(3)]
    cached_encodings = [
        bpe.WordEncoder(load_test_tokenizer(TOKENIZER_FILES[0])).encode_afresh(part)
        for part in parts
    ]
    encoder = bpe.WordEncoder(load_test_tokenizer(TOKENIZER_FILES[0]))
    assert bpe.merge_encoded_parts(
        encoder, parts, cached_encodings
    ) == encoder.encode_afresh("".join(parts))
    assert len(encoder.known) < 20


def test_chunking_is_independent_of_passage_offset(spark):
    passage = random_text(0, 2000).replace("a", "ä")
    texts = [
        random_text(1) + passage,
        "",
        random_text(2, 250_000) + passage + random_text(3),
    ]
    chunks = Chunks.of(pa.array(texts), 128)
    first_hashes, last_hashes = (chunks.hashes[chunks.rows == row] for row in (0, 2))
    assert np.isin(first_hashes, last_hashes).mean() > 0.8
    assert list(Chunks.of(pa.array(texts[2:]), 128).hashes) == list(last_hashes)
    duplicates = find_duplicate_chunks(make_documents_df(spark, enumerate(texts)), 128)
    assert duplicates.holds(np.intersect1d(first_hashes, last_hashes)).all()
    assert duplicates.holds(np.setdiff1d(last_hashes, first_hashes)).mean() < 0.01


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_encode_and_decode_match_tokenizer_on_edge_cases_and_shared_text(spark, file):
    tokenizer = load_test_tokenizer(file)
    rows = edge_case_documents() + [
        (n, random_text(n, n) + "".join(EDGE_CASE_FRAGMENTS) * 3 + random_text(0))
        for n in range(30)
    ]
    rows += [
        (40, random_text(8, 3000)),
        (41, random_text(1).replace(" ", "")),
        (42, random_text(1).replace(" ", "")),
    ]
    result_df = bpe.encode(
        make_documents_df(spark, rows), tokenizer, with_decoded=True, chunk_bytes=64
    )
    encoded = (
        result_df.withColumn("again", bpe.decode("ids", tokenizer))
        .toArrow()
        .to_pylist()
    )
    expected = Counter(
        (doc_id, tuple(encode_token_ids(file, text))) for doc_id, text in rows
    )
    assert Counter((row["doc_id"], tuple(row["ids"])) for row in encoded) == expected
    for row in encoded:
        assert row["packed_ids"] == np.array(row["ids"], "<u4").tobytes()
        text = tokenizer.decode(row["ids"], skip_special_tokens=False)
        assert row["decoded"] == row["again"] == text


def test_decode_skips_invalid_token_ids(spark):
    ids_df = table(
        spark, [(None,), ([None, -1, 320, 10**6],)], ids=pa.list_(pa.int32())
    )
    decoded_df = ids_df.select(
        bpe.decode("ids", load_test_tokenizer(TOKENIZER_FILES[0]))
    )
    assert sorted(text for (text,) in decoded_df.collect()) == ["", "a</w>"]


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.encode(
            make_documents_df(spark, []), load_test_tokenizer(TOKENIZER_FILES[0])
        ).count()
        == 0
    )


def test_rejects_tokenizer_with_cross_word_dependencies(tmp_path):
    tokenizer = Tokenizer.from_str(load_test_tokenizer(TOKENIZER_FILES[1]).to_str())
    tokenizer.normalizer = Strip()
    tokenizer.save(str(tmp_path / "stripping.json"))
    with pytest.raises(ValueError, match="independently"):
        bpe.load_tokenizer(str(tmp_path / "stripping.json"))


def test_sample_digests_match_reference_tokenizer(spark, sample_dir):
    result = collect_by_key(queries.token_digests(spark, sample_dir), "doc_id")
    docs = run_sql("FROM documents", sample_dir).to_pylist()
    assert len(result) == len(docs)
    for doc in docs:
        ids = encode_token_ids(TOKENIZER_FILES[0], doc["text"])
        decoded = load_test_tokenizer(TOKENIZER_FILES[0]).decode(
            ids, skip_special_tokens=False
        )
        assert result[doc["doc_id"]] == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest(),
        }
