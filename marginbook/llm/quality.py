"""Compression-based text quality scoring.

One zstandard dictionary is trained on good texts and one on bad texts. A text compresses best with
the dictionary of the class it resembles. The difference between its two compressed sizes, per byte
of text, is calibrated into the probability that the text is good.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length

from marginbook.llm.texts import text_bytes
from marginbook.llm.training import (
    CLASSES,
    NUM_FOLDS,
    Calibration,
    LabelledSample,
    fold_index,
)

# Compress in blocks; otherwise a long text would back-reference itself instead of the dictionary.
BLOCK_BYTES = 512
DICTIONARY_BYTES = 32 * 1024
COMPRESSION_LEVEL = 3
# Smooth each text's savings rate with this many bytes at the typical rate, as short texts are noisy.
TYPICAL_BYTES = 40
# Per-byte savings or losses beyond this rate add diminishing confidence.
CONFIDENT_SAVINGS_RATE = 0.05


@dataclass(frozen=True)
class CompressionDictionaries:
    """A pair of zstandard dictionaries, one trained on bad text and one on good text."""

    bad: bytes
    good: bytes

    @classmethod
    def of(cls, texts: Sequence[bytes], labels: Sequence[int]) -> Self:
        """Train one dictionary per class, deduplicating its lines so boilerplate doesn't fill it."""
        unique_lines: list[dict[bytes, None]] = [{} for _ in CLASSES]
        for text, label in zip(texts, labels):
            unique_lines[label] |= dict.fromkeys(text.split(b"\n"))
        samples = [b"\n".join(lines) for lines in unique_lines]
        try:
            trained = [
                zstandard.train_dictionary(
                    DICTIONARY_BYTES,
                    _split_into_blocks(sample),
                    k=50,
                    d=6,
                    level=COMPRESSION_LEVEL,
                )
                for sample in samples
            ]
        except zstandard.ZstdError:
            # Too few blocks to train on, so fall back to raw-content dictionaries.
            return cls(*(sample[-DICTIONARY_BYTES:] for sample in samples))
        return cls(*(dictionary.as_bytes() for dictionary in trained))

    def savings(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return each text's compressed size with the bad dictionary minus that with the good one."""
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            ).compress
            for dictionary in (self.bad, self.good)
        )
        bytes_saved = (
            sum(
                len(compress_bad(block)) - len(compress_good(block))
                for block in _split_into_blocks(text)
            )
            for text in texts
        )
        return np.fromiter(bytes_saved, np.int64)


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries and a calibration that maps savings rates to probabilities."""

    dictionaries: CompressionDictionaries
    typical_rate: float
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 2000,
        max_bytes: int = 4 << 20,
    ) -> Self:
        """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, label), where 1 means good.

        At most ``max_rows`` texts and ``max_bytes`` are collected per class; see `LabelledSample`.
        Calibration uses out-of-fold scores: each fold is scored with dictionaries trained on the
        other folds. If either class has no texts, every score is the fraction of good labels, or 1
        if there are no labels.
        """
        sample = LabelledSample.draw(docs, labels, max_rows, max_bytes)
        rows = sample.rows.select(
            "draw", "label", "size", fold_index(), text_bytes("text")
        ).toArrow()
        _, labels, sizes, folds, texts = (
            column.to_numpy() for column in rows.sort_by("draw")
        )
        bytes_saved = np.zeros(len(texts))
        for is_held_out in (folds == fold for fold in range(NUM_FOLDS)):
            fold_dictionaries = CompressionDictionaries.of(
                texts[~is_held_out], labels[~is_held_out]
            )
            bytes_saved[is_held_out] = fold_dictionaries.savings(texts[is_held_out])
        typical_rate = (
            float(np.median((bytes_saved / sizes)[labels == 1]))
            if labels.any()
            else 0.0
        )
        positive_rate = sample.share_of_ones(unlabelled=1.0)
        calibration = Calibration.fit(
            _savings_rate(bytes_saved, sizes, typical_rate),
            labels,
            positive_rate,
            CONFIDENT_SAVINGS_RATE,
        )
        return cls(CompressionDictionaries.of(texts, labels), typical_rate, calibration)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good, using the full text regardless of length.

        Identical texts get the same score. A null or empty text carries no evidence of low quality,
        so it scores like a typical good text.
        """
        dictionaries = self.dictionaries
        data = text_bytes(text)

        @arrow_udf("long")
        def compute_savings(texts: pa.Array) -> pa.Array:
            return pa.array(dictionaries.savings(value.as_py() for value in texts))

        return self.calibration.probability(
            _savings_rate(compute_savings(data), length(data), self.typical_rate)
        )


def _savings_rate[Values: (Column, np.ndarray)](
    bytes_saved: Values, size: Values, typical_rate: float
) -> Values:
    """Return the good dictionary's savings per byte of text, smoothed towards ``typical_rate``."""
    return (bytes_saved + typical_rate * TYPICAL_BYTES) / (size + TYPICAL_BYTES)


def _split_into_blocks(data: bytes) -> list[bytes]:
    return [
        data[start : start + BLOCK_BYTES] for start in range(0, len(data), BLOCK_BYTES)
    ]
