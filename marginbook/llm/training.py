"""Shared training utilities for text classifiers: bounded sampling and probability calibration."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    broadcast,
    col,
    exp,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from marginbook.llm.texts import sanitize_text
from marginbook.sinks import materialize

CLASSES = (0, 1)
NUM_FOLDS = 4
# Maximum fraction of a class's byte budget per text, so a few long texts can't dominate the sample.
MAX_TEXT_SHARE = 1 / 16
REGULARIZATION = 0.01


@dataclass(frozen=True)
class LabelledSample:
    """A deduplicated, stratified training sample, materialized in the shared directory.

    ``rows`` holds ``text``, ``label`` and a pseudorandom sort key, ``draw``. Classes are sampled
    separately, so ``labelled`` records the class counts before sampling.
    """

    rows: DataFrame
    labelled: tuple[int, int]

    @classmethod
    def draw(
        cls, docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
    ) -> Self:
        """Deterministically sample up to ``max_rows`` full texts and ``max_bytes`` per class.

        ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, ids with conflicting
        labels, null ids and empty texts are dropped as uninformative. Duplicates count once.
        """
        valid_labels = materialize(
            labels.where(col("label").isin(*CLASSES) & col("doc_id").isNotNull())
            .groupBy("doc_id")
            .agg(
                F.min("label").cast("int").alias("label"),
                F.max("label").alias("highest"),
            )
            .where("label = highest")
            .drop("highest")
        )
        class_counts = dict(valid_labels.groupBy("label").count().collect())
        negatives, positives = (
            valid_labels.where(col("label") == label)
            .orderBy(xxhash64("doc_id"))
            .limit(max_rows)
            for label in CLASSES
        )
        texts = materialize(
            docs.select("doc_id", "text")
            .join(broadcast(negatives.union(positives)), "doc_id")
            .select("label", sanitize_text("text").alias("text"))
            .where(octet_length("text").between(1, max_bytes * MAX_TEXT_SHARE))
            .distinct()
            .withColumns({"draw": xxhash64("text"), "size": octet_length("text")})
        )
        keep_negative, keep_positive = (
            _class_sample_condition(texts, label, max_rows, max_bytes)
            for label in CLASSES
        )
        return cls(
            texts.where(keep_negative | keep_positive),
            (class_counts.get(0, 0), class_counts.get(1, 0)),
        )

    def share_of_ones(self, unlabelled: float) -> float:
        return (
            self.labelled[1] / sum(self.labelled) if any(self.labelled) else unlabelled
        )


def _class_sample_condition(
    texts: DataFrame, label: int, max_rows: int, max_bytes: int
) -> Column:
    """Build a filter that selects a class's rows in ``draw`` order, up to the row and byte limits."""
    is_class = col("label") == label
    candidates = (
        texts.where(is_class)
        .select("draw", "size")
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    selected_keys = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_bytes
    ]
    return (
        is_class & (col("draw") <= int(selected_keys[-1]))
        if len(selected_keys)
        else lit(False)
    )


def fold_index() -> Column:
    """Return the zero-based cross-validation fold of a `LabelledSample` row."""
    return pmod("draw", lit(NUM_FOLDS))


@dataclass(frozen=True)
class Calibration:
    """An increasing logistic mapping from raw scores (evidence) to the probability of label 1.

    Evidence beyond ``clear`` is compressed logarithmically so that extreme scores don't flatten the
    curve for borderline cases. Weak L2 regularization keeps the slope finite for separable classes.
    """

    slope: float
    intercept: float
    clear: float

    @classmethod
    def fit(
        cls,
        evidence: np.ndarray,
        labels: np.ndarray,
        positive_rate: float,
        clear: float,
    ) -> Self:
        """Fit on held-out evidence, weighting the classes to match the true ``positive_rate``.

        If a class is missing or the evidence is uninformative, the result always predicts that rate.
        """
        prior = float(np.clip(positive_rate, 1e-9, 1 - 1e-9))
        baseline = cls(0.0, float(np.log(prior / (1 - prior))), clear)
        evidence = np.arcsinh(evidence / clear)
        num_negative, num_positive = np.bincount(labels, minlength=2)
        if not (num_negative and num_positive and evidence.std() > 1e-12):
            return baseline
        mean, std = evidence.mean(), evidence.std()
        weights = len(labels) * np.where(
            labels, prior / num_positive, (1 - prior) / num_negative
        )
        slope, intercept = _fit_logistic((evidence - mean) / std, labels, weights)
        if slope <= 0:
            return baseline
        return cls(float(slope / std), float(intercept - slope * mean / std), clear)

    def probability(self, evidence: Column) -> Column:
        return 1 / (
            1 + exp(-(asinh(evidence / self.clear) * self.slope + self.intercept))
        )


def _fit_logistic(
    values: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept using Newton's method with backtracking line search."""
    design = np.column_stack([values, np.ones_like(values)])

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + REGULARIZATION * coefs @ coefs / 2
        )

    coefs = np.zeros(2)
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -(design @ coefs)))
        hessian = design.T * (
            weights * probs * (1 - probs)
        ) @ design + REGULARIZATION * np.eye(2)
        neg_gradient = design.T @ (weights * (targets - probs)) - REGULARIZATION * coefs
        step = np.linalg.solve(hessian, neg_gradient)
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs += step
        if np.abs(step).max() < 1e-8:
            break
    return coefs
