"""Byte-level interpolated Kneser-Ney models of word spelling.

An n-gram is up to eight bytes packed into an integer, with the predicted byte least significant.
Contexts never cross a word boundary and are zero-padded instead. Each word ends in a space.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

ORDER = 8
SPACE = 32
BACKOFF_DISCOUNT = 0.75


def ngrams(data: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Return the packed n-gram ending at each byte of ``data[start:stop]``."""
    prefix = data[max(start - ORDER + 1, 0) : start]
    padding = np.full(ORDER - 1 - len(prefix), SPACE, np.uint8)
    padded = np.concatenate([padding, prefix, data[start:stop]])
    count = len(padded) - ORDER + 1
    grams = np.ndarray(count, ">u8", padded, strides=(1,)).astype(np.uint64)
    for lag in range(1, ORDER):
        grams[padded[ORDER - 1 - lag :][:count] == SPACE] &= _suffix_mask(lag)
    return grams


@dataclass(frozen=True)
class NgramLevel:
    """The parameters of one n-gram order.

    ``kept`` holds each n-gram's discounted probability, and ``handed_down`` holds each context's
    backoff weight.
    """

    grams: np.ndarray
    kept: np.ndarray
    contexts: np.ndarray
    handed_down: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, counts: np.ndarray, discount: float) -> Self:
        """Build a level by discounting the counts of sorted, distinct n-grams."""
        contexts, context_indices = np.unique(
            grams >> np.uint64(8), return_inverse=True
        )
        totals = np.bincount(context_indices, counts)
        discounted_probs = (
            np.maximum(counts - discount, 0) / np.maximum(totals, 1)[context_indices]
        )
        backoff_weights = 1 - np.bincount(context_indices, discounted_probs)
        gram_mask = discounted_probs > 0
        context_mask = backoff_weights < 1
        return cls(
            grams[gram_mask],
            discounted_probs[gram_mask].astype(np.float32),
            contexts[context_mask],
            backoff_weights[context_mask].astype(np.float32),
        )

    def interpolate(self, grams: np.ndarray, lower_probs: np.ndarray) -> np.ndarray:
        """Return each n-gram's last-byte probability, interpolated with the next lower order."""
        weight = _look_up(
            self.contexts, self.handed_down, grams >> np.uint64(8), missing=1
        )
        return _look_up(self.grams, self.kept, grams, missing=0) + weight * lower_probs


@dataclass(frozen=True)
class BackoffModel:
    """The lower orders, based on continuation counts (distinct bytes preceding each n-gram)."""

    levels: tuple[NgramLevel, ...]

    @classmethod
    def of(cls, grams: np.ndarray) -> Self:
        """Derive all continuation counts from the distinct n-grams of the highest order."""
        levels = []
        for order in range(ORDER - 1, 0, -1):
            grams, continuation_counts = np.unique(
                grams & _suffix_mask(order), return_counts=True
            )
            levels.append(NgramLevel.of(grams, continuation_counts, BACKOFF_DISCOUNT))
        return cls(tuple(reversed(levels)))

    def probability(self, grams: np.ndarray, order: int = ORDER - 1) -> np.ndarray:
        if order == 0:
            return np.full(len(grams), 1 / 256)
        suffixes, suffix_indices = np.unique(
            grams & _suffix_mask(order), return_inverse=True
        )
        lower_probs = self.probability(suffixes, order - 1)
        return self.levels[order - 1].interpolate(suffixes, lower_probs)[suffix_indices]


def _suffix_mask(num_bytes: int) -> np.uint64:
    return np.uint64((1 << 8 * num_bytes) - 1)


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, missing: int
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), missing)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], missing)
