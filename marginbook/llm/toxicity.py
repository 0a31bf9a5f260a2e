"""Toxicity classification using class-conditional Kneser-Ney language models.

The toxic and non-toxic classes each have a byte-level model of their words, so unseen inflections
of a known insult are still recognised. Only the highest n-gram order is class-specific. Both models
back off to shared continuation counts, so rare expressions are about equally likely in each.

Even toxic text consists mostly of non-toxic words. Its likelihood is therefore a mixture: each
word's stem comes from the toxic model with a small probability, and everything else from the
non-toxic model. Otherwise, noise from harmless words would outweigh the few informative ones. The
per-word log-likelihood ratio (the evidence) is calibrated into a probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    count_if,
    explode,
    lit,
    lower,
    regexp_replace,
    split,
)

from marginbook.llm.kneser_ney import BackoffModel, NgramLevel, ngrams
from marginbook.llm.texts import flatten_bytes, slice_by_bytes, sanitize_text
from marginbook.llm.training import (
    CLASSES,
    NUM_FOLDS,
    Calibration,
    LabelledSample,
    fold_index,
)

# N-grams seen only once in a class back off entirely to the shared counts.
CLASS_DISCOUNT = 1.0
TOXIC_WORD_SHARE = 0.01
# Pseudocount of neutral words added to each text, since a single unusual word is weak evidence.
NEUTRAL_WORDS = 30
# Fixed-point unit for summing logarithms, so rounding doesn't depend on neighbouring words.
LOG_UNIT = 1e-6
SLICE_BYTES = 2 << 20
BLOCK_NGRAMS = 1 << 19


@dataclass(frozen=True)
class ClassLanguageModels:
    """Non-toxic and toxic language models that differ only in their highest n-gram order."""

    ordinary: NgramLevel
    toxic: NgramLevel
    shared: BackoffModel

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each space-delimited text's per-word log-likelihood ratio, toxic vs. non-toxic."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        words = tokens.flatten().filter(is_word).dictionary_encode()
        toxic_log_ratios = np.log(TOXIC_WORD_SHARE) + self._log_ratios(words.dictionary)
        word_scores = np.logaddexp(np.log1p(-TOXIC_WORD_SHARE), toxic_log_ratios)[
            words.indices.to_numpy()
        ]
        word_counts = np.bincount(text_indices, minlength=len(texts))
        return np.bincount(text_indices, word_scores, len(texts)) / (
            word_counts + NEUTRAL_WORDS
        )

    def _log_ratios(self, words: pa.Array) -> np.ndarray:
        """Return each word's toxic-stem log-likelihood ratio, marginalized over stem byte lengths."""
        data, offsets = _words_to_bytes(words)
        log_ratios = np.empty(len(data), np.int64)
        for start in range(0, len(data), BLOCK_NGRAMS):
            stop = start + BLOCK_NGRAMS
            grams, gram_indices = np.unique(
                ngrams(data, start, stop), return_inverse=True
            )
            backoff_probs = self.shared.probability(grams)
            ratio = self.toxic.interpolate(
                grams, backoff_probs
            ) / self.ordinary.interpolate(grams, backoff_probs)
            log_ratios[start:stop] = np.rint(np.log(ratio) / LOG_UNIT)[gram_indices]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        prefix_sums = np.cumsum(log_ratios)
        prefix_sums -= np.repeat(prefix_sums[starts] - log_ratios[starts], lengths)
        return np.logaddexp.reduceat(prefix_sums * LOG_UNIT, starts) - np.log(lengths)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier combining per-class language models with probability calibration."""

    models: ClassLanguageModels
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 4000,
        max_bytes: int = 8 << 20,
    ) -> Self:
        """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, label), where 1 is toxic.

        Samples at most ``max_rows`` texts and ``max_bytes`` per class, which also bounds the number
        of n-grams; see `LabelledSample`. Calibration uses out-of-fold scores. If either class has
        no texts, every score equals the fraction of toxic labels, or 0 if there are no labels.
        """
        sample = LabelledSample.draw(docs, labels, max_rows, max_bytes)
        grams, counts = _count_ngrams(sample.rows)
        backoff_model = BackoffModel.of(grams)

        def build_models(counts_by_class: np.ndarray) -> ClassLanguageModels:
            non_toxic, toxic = (
                NgramLevel.of(grams, class_counts, CLASS_DISCOUNT)
                for class_counts in counts_by_class
            )
            return ClassLanguageModels(non_toxic, toxic, backoff_model)

        total_counts = counts.sum(axis=0)
        fold_models = [
            build_models(total_counts - fold_counts) for fold_counts in counts
        ]
        evidence = _compute_evidence(col("text"), fold_models, fold_index())
        out_of_fold = sample.rows.select("draw", "label", evidence.alias("evidence"))
        _, targets, evidence = (
            column.to_numpy() for column in out_of_fold.toArrow().sort_by("draw")
        )
        positive_rate = sample.share_of_ones(unlabelled=0.0)
        return cls(
            build_models(total_counts),
            Calibration.fit(evidence, targets, positive_rate, TOXIC_WORD_SHARE),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, without truncating it.

        Case and punctuation are ignored, and identical texts get the same score. Text that is null,
        empty or has no words is equally likely in both classes and gets the score for zero evidence.
        """
        return self.calibration.probability(
            _compute_evidence(text, [self.models], lit(0))
        )


def _normalize_text(text: Column | str) -> Column:
    return regexp_replace(lower(sanitize_text(text)), r"[^ \p{L}\p{M}\p{N}]", " ")


def _words_to_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the words, each with a trailing space, and their offsets."""
    return flatten_bytes(pc.binary_join_element_wise(words.cast(pa.string()), "", " "))


def _count_ngrams(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted n-grams and their counts by fold and class, deduplicating words per text."""

    @arrow_udf("array<long>")
    def extract_ngrams(words: pa.Array) -> pa.Array:
        data, offsets = _words_to_bytes(words)
        grams = ngrams(data, 0, len(data)).view(np.int64)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), grams)

    count_cols = [f"cell_{i}" for i in range(NUM_FOLDS * len(CLASSES))]
    fold_class_index = fold_index() * len(CLASSES) + col("label")
    word = explode(array_distinct(split(_normalize_text("text"), " ")))
    count_table = (
        sample.select(fold_class_index.alias("cell"), word.alias("word"))
        .where("word != ''")
        .groupBy("word")
        .agg(
            *(
                count_if(col("cell") == i).alias(name)
                for i, name in enumerate(count_cols)
            )
        )
        .select(explode(extract_ngrams("word")).alias("gram"), *count_cols)
        .groupBy("gram")
        .agg(*(F.sum(name).cast("int").alias(name) for name in count_cols))
        .toArrow()
    )
    grams = count_table["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    counts = np.array([count_table[name].to_numpy()[order] for name in count_cols])
    return grams[order], counts.reshape(NUM_FOLDS, len(CLASSES), len(grams))


def _compute_evidence(
    text: Column | str, models: Sequence[ClassLanguageModels], model_index: Column
) -> Column:
    """Compute each row's evidence using the model selected by ``model_index``."""

    @arrow_udf("double")
    def evidence(texts: pa.Array, model_indices: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for row_slice in slice_by_bytes(texts, SLICE_BYTES):
            slice_model_indices = model_indices[row_slice].to_numpy()
            for i in np.unique(slice_model_indices):
                row_mask = slice_model_indices == i
                scores[row_slice][row_mask] = models[i].evidence(
                    texts[row_slice].filter(row_mask)
                )
        return pa.array(scores)

    return evidence(_normalize_text(text), model_index)
