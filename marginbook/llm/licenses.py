"""Detect short license notices with fuzzy matching.

A notice that allows k edits is split into k + 1 seeds, so every match contains at least one seed
unchanged. A single Aho-Corasick pass finds all seeds, and the regex library's fuzzy matching then
verifies only those candidate positions.

Texts and notices are normalized to words joined by single spaces. A word is a run of ASCII letters,
ASCII digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from marginbook.llm.texts import sanitize_text

# Translation table that lowercases word bytes and maps all other bytes to a space.
CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

SPAN_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "first_word": pa.int64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)
SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "spans": pa.list_(SPAN_TYPE)})


@dataclass(frozen=True)
class Notice:
    """A license phrase, its label, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Common notices. Short ones allow few or no edits to avoid false positives on ordinary words.
NOTICES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license", 2),
    Notice("reserved", "all rights reserved", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("apache", "apache license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("mit", "the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
)


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Find notices in the full text of each row of ``docs`` (doc_id, text), without a shuffle.

    Returns one row per input row, including duplicates and null ids: ``doc_id``, ``n_words`` and
    ``spans``, ordered by position. Each span covers whole words and holds the notice's ``label``
    and ``phrase``, the edit distance ``edits``, the ``first_word`` index, and ``start`` and
    ``stop`` character offsets into the original text. All positions are zero-based.

    Every exact match is reported. A fuzzy match is dropped if it overlaps a span of the same notice
    with fewer edits or, on a tie, an earlier start. Null text is treated as empty and has no spans.
    An empty table returns no rows, and other columns are ignored.
    """
    matcher = NoticeMatcher(notices)

    @arrow_udf(from_arrow_type(SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [matcher.scan(text.as_py()) for text in texts], SCAN_RESULT_TYPE
        )

    scanned = docs.select(
        "doc_id", scan(sanitize_text("text").cast("binary")).alias("scan")
    )
    return scanned.select("doc_id", "scan.*")


class NoticeMatcher:
    """Matches notices using an Aho-Corasick seed automaton and fuzzy regex patterns."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = [
            Notice(
                notice.label,
                _normalize_whitespace(
                    notice.phrase.encode().translate(CASE_FOLD_TABLE)
                ),
                notice.max_edits,
            )
            for notice in dict.fromkeys(notices)
        ]
        if not self.notices or any(
            len(notice.phrase) <= notice.max_edits for notice in self.notices
        ):
            raise ValueError(
                "notices are needed, each with more characters than it allows edits"
            )
        self.patterns = [
            [
                regex.compile(f"(?:{regex.escape(notice.phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice in self.notices
        ]
        self.seeds = ahocorasick.Automaton()
        for notice_idx, notice in enumerate(self.notices):
            boundaries = (
                np.linspace(0, len(notice.phrase), notice.max_edits + 2)
                .astype(int)
                .tolist()
            )
            for start, stop in pairwise(boundaries):
                seed = notice.phrase[start:stop]
                self.seeds.add_word(
                    seed, [*self.seeds.get(seed, []), (notice_idx, stop)]
                )
        self.seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and matching spans of a UTF-8 text."""
        folded = text.translate(CASE_FOLD_TABLE)
        normalized = _normalize_whitespace(folded)
        candidates = {
            (notice_idx, end_idx + 1 - seed_stop)
            for end_idx, seed_entries in self.seeds.iter(normalized)
            for notice_idx, seed_stop in seed_entries
        }
        verified = {
            span
            for candidate in candidates
            for span in self._verify(normalized, *candidate)
        }
        word_count = normalized.count(" ") + 1 if normalized else 0
        return word_count, (
            list(self._located(folded, normalized, _select_best_spans(verified)))
            if verified
            else []
        )

    def _verify(
        self, normalized: str, notice_idx: int, start: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield whole-word notice matches near ``start`` as (edits, start, stop, notice_idx)."""
        notice = self.notices[notice_idx]
        max_edits = notice.max_edits
        stop = start + len(notice.phrase)
        start_range = range(
            max(start - max_edits, 0), min(start + max_edits + 1, len(normalized))
        )
        stop_range = range(
            max(stop - max_edits, 1), min(stop + max_edits, len(normalized)) + 1
        )
        starts = [pos for pos in start_range if pos == 0 or normalized[pos - 1] == " "]
        stops = [
            pos
            for pos in stop_range
            if pos == len(normalized) or normalized[pos] == " "
        ]
        for start, stop in product(starts, stops):
            for edits, pattern in enumerate(self.patterns[notice_idx]):
                if pattern.fullmatch(normalized[start:stop]):
                    yield edits, start, stop, notice_idx
                    break

    def _located(
        self, folded: bytes, normalized: str, spans: list[tuple]
    ) -> Iterator[tuple]:
        """Map normalized offsets to word indices and character offsets in the original text."""
        data = np.frombuffer(folded, np.uint8)
        in_word = data[data & 0xC0 != 0x80] != ord(" ")
        word_bounds = np.flatnonzero(
            np.diff(in_word, prepend=False, append=False)
        ).reshape(-1, 2)
        first_word = prev_start = 0
        for start, notice_idx, stop, edits in spans:
            first_word = first_word + normalized.count(" ", prev_start, start)
            prev_start = start
            last_word = first_word + normalized.count(" ", start, stop)
            notice = self.notices[notice_idx]
            yield notice.label, notice.phrase, edits, first_word, word_bounds[
                first_word, 0
            ], word_bounds[last_word, 1]


def _normalize_whitespace(folded: bytes) -> str:
    return b" ".join(folded.split()).decode()


def _select_best_spans(
    verified: set[tuple[int, int, int, int]],
) -> list[tuple[int, int, int, int]]:
    """Drop fuzzy matches that overlap a better match of the same notice.

    Returns the remaining spans as sorted (start, notice_idx, stop, edits) tuples.
    """
    selected, covered = [], set()
    for edits, start, stop, notice_idx in sorted(verified):
        positions = {(notice_idx, pos) for pos in range(start, stop)}
        if edits == 0 or covered.isdisjoint(positions):
            selected.append((start, notice_idx, stop, edits))
            covered |= positions
    return sorted(selected)
