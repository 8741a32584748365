"""A gap-weighted subsequence kernel for words, and a support vector machine using its Nyström approximation.

Two words are similar if they share character subsequences, each down-weighted for every character it skips
(Lodhi et al., "Text Classification using String Kernels", 2002). This makes the kernel robust to insertions,
deletions and substitutions. The SVM is fitted in the space spanned by a few landmark words (Williams and
Seeger, "Using the Nyström Method to Speed Up Kernel Machines", 2001).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FEATURE_BITS = 22
_WORDS_PER_STEP = 512
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xD3A2646D], np.uint32
)


class WordFeatures(NamedTuple):
    """Concatenated sparse feature vectors for a batch of words. The vector of ``words[i]`` begins at ``starts[i]``."""

    words: np.ndarray
    starts: np.ndarray
    codes: np.ndarray
    weights: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(self.words, np.diff(self.starts, append=len(self.codes)))


@dataclass(frozen=True)
class SubsequenceKernel:
    """Compares subsequences of ``length`` characters, counting the two word boundaries as characters.

    Each skipped character multiplies the weight by ``decay``, and at most ``max_gaps`` are skipped. The kernel is
    normalised, so a word has similarity 1 with itself.
    """

    length: int = 4
    max_gaps: int = 2
    decay: float = 0.7

    def features(self, words: pa.Array) -> Iterator[WordFeatures]:
        """Yield batches of unit vectors over hashed subsequences. Their dot products are the kernel values."""
        sizes = np.maximum(pc.utf8_length(words).to_numpy(), self.length - 2)
        for size in np.unique(sizes).tolist():
            indices = np.flatnonzero(sizes == size)
            chars = np.zeros((len(indices), size + 2), np.uint32)
            chars[:, 1:-1] = (
                words.take(indices)
                .to_numpy(False)
                .astype(f"U{size}")
                .view(np.uint32)
                .reshape(-1, size)
            )
            positions, gaps = self._subsequences(size + 2)
            for start in range(0, len(indices), _WORDS_PER_STEP):
                batch_slice = slice(start, start + _WORDS_PER_STEP)
                yield WordFeatures(
                    indices[batch_slice],
                    *self._vectors(chars[batch_slice], positions, gaps),
                )

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between words (rows) and landmarks (columns)."""
        columns, codes, weights = self.entries(landmarks)
        order = np.argsort(codes, kind="stable")
        columns = columns[order]
        codes = codes[order]
        weights = weights[order]
        result = np.zeros((len(words), len(landmarks)), np.float32)
        for batch in self.features(words):
            match_starts = np.searchsorted(codes, batch.codes)
            match_counts = (
                np.searchsorted(codes, batch.codes, side="right") - match_starts
            )
            word_entries = np.repeat(np.arange(len(match_counts)), match_counts)
            landmark_entries = (
                np.arange(len(word_entries))
                + (match_starts - np.cumsum(match_counts) + match_counts)[word_entries]
            )
            np.add.at(
                result,
                (batch.owners()[word_entries], columns[landmark_entries]),
                batch.weights[word_entries] * weights[landmark_entries],
            )
        return result

    def entries(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """Return all features of the words in sparse coordinate form: word indices, feature codes and weights."""
        batches = [
            (batch.owners(), batch.codes, batch.weights)
            for batch in self.features(words)
        ]
        return tuple(map(np.concatenate, zip(*batches)))

    def _subsequences(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        patterns = [
            (0, *rest)
            for rest in combinations(
                range(1, self.length + self.max_gaps), self.length - 1
            )
        ]
        positions = np.array(
            [
                [start + offset for offset in pattern]
                for pattern in patterns
                for start in range(size - pattern[-1])
            ]
        )
        return positions, (positions[:, -1] - positions[:, 0] + 1 - self.length).astype(
            np.uint32
        )

    def _vectors(
        self, chars: np.ndarray, positions: np.ndarray, gaps: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        hashes = np.zeros((len(chars), len(positions)), np.uint32)
        for column, multiplier in zip(
            positions.T, _HASH_MULTIPLIERS[: self.length], strict=True
        ):
            mixed = (chars + 1) * multiplier
            hashes += ((mixed ^ mixed >> 15) * multiplier).take(column, axis=1)
        # Pack the gap counts into the spare low bits so a single sort groups each word's repeated subsequences.
        spare_bits = 32 - FEATURE_BITS
        packed = np.sort(hashes >> spare_bits << spare_bits | gaps, axis=1)
        codes = packed >> spare_bits
        is_first = np.ones(codes.shape, bool)
        is_first[:, 1:] = codes[:, 1:] != codes[:, :-1]
        decays = (self.decay ** np.arange(self.max_gaps + 1)).take(
            packed & (1 << spare_bits) - 1
        )
        weights = np.bincount(np.cumsum(is_first) - 1, decays.ravel()).astype(
            np.float32
        )
        counts = is_first.sum(axis=1)
        starts = np.cumsum(counts) - counts
        return (
            starts,
            codes[is_first],
            weights / np.repeat(np.sqrt(np.add.reduceat(weights**2, starts)), counts),
        )


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM. A word's margin is ``bias`` plus the coefficient-weighted sum of its kernel with each landmark."""

    kernel: SubsequenceKernel
    landmarks: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = ()
    bias: float = -1.0

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        words: pa.Array,
        signs: np.ndarray,
        costs: np.ndarray,
        landmarks: pa.Array,
    ) -> "KernelMachine":
        """Fit a classifier to words labelled 1 or -1 in ``signs``. ``costs`` weight each word's squared hinge loss."""
        eigvals, eigvecs = np.linalg.eigh(
            kernel.matrix(landmarks, landmarks).astype(np.float64)
        )
        whitening = (
            eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        ).astype(np.float32)
        embeddings = np.ones((len(words), whitening.shape[1] + 1), np.float32)
        embeddings[:, :-1] = kernel.matrix(words, landmarks) @ whitening
        *weights, bias = _fit_linear_svm(embeddings, signs, costs).tolist()
        return cls(
            kernel,
            tuple(landmarks.to_pylist()),
            tuple((whitening @ weights).tolist()),
            bias,
        )


class MarginScorer:
    """Computes SVM margins. Landmarks are summed into one weight vector, so their count adds no per-word cost."""

    def __init__(self, model: KernelMachine):
        self._machine = model
        self._plane = np.zeros(1 << FEATURE_BITS, np.float32)
        if model.landmarks:
            landmark_indices, codes, weights = model.kernel.entries(
                pa.array(model.landmarks)
            )
            np.add.at(
                self._plane,
                codes,
                weights * np.array(model.coefficients, np.float32)[landmark_indices],
            )

    def __call__(self, words: pa.Array) -> np.ndarray:
        margins = np.full(len(words), self._machine.bias, np.float32)
        for batch in self._machine.kernel.features(words):
            margins[batch.words] += np.add.reduceat(
                self._plane.take(batch.codes) * batch.weights, batch.starts
            )
        return margins


def _fit_linear_svm(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray, max_iter: int = 30
) -> np.ndarray:
    """Minimise squared hinge loss by Newton's method (Keerthi and DeCoste, 2005). Each step is a ridge regression."""

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - signs * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(max_iter):
        violates_margin = signs * (features @ weights) < 1
        scales = np.sqrt(costs[violates_margin]).astype(np.float32)
        scaled = features[violates_margin] * scales[:, None]
        targets = (signs[violates_margin] * scales).astype(np.float32)
        solution = np.linalg.solve(
            scaled.T @ scaled + np.eye(len(weights)), scaled.T @ targets
        ).astype(np.float32)
        next_weights = min(
            (weights + (solution - weights) / 2**halvings for halvings in range(6)),
            key=loss,
        )
        if loss(next_weights) > loss(weights) * (1 - 1e-4):
            break
        weights = next_weights
    return weights
