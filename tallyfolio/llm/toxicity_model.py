"""Toxicity classifier: an SVM with a subsequence string kernel, trained on labelled sentences.

A sentence is toxic if any of its words is, which makes this multiple-instance learning (Andrews et al., "Support
Vector Machines for Multiple-Instance Learning", 2002). Positive examples are the discriminative words of toxic
sentences, plus variants with one character inserted; negative examples are the words of clean sentences. Logistic
regression then maps the count and density of a text's positive words to a score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfolio.llm.batches import (
    WordCache,
    Words,
    to_binary_array,
    lengths_to_offsets,
    iter_slice_bounds,
    get_text_buffers,
)
from tallyfolio.llm.string_kernel import KernelMachine, MarginScorer, SubsequenceKernel

_SENTENCE_END_PATTERN = r"[.!?]+\s+|\n"
_SPELT_OUT_LETTERS = 4
_WINDOW_CHARS = 24
# A substring is discriminative if it is _MIN_ODDS times more frequent in toxic sentences and passes the G-test.
_SUBSTRING_KERNEL = SubsequenceKernel(length=5, max_gaps=0)
_MIN_ODDS = 10
_MIN_G_STATISTIC = 25.0
_MINING_PASSES = 3
_NEGATIVES_PER_PASS = 2000
_NUM_SIGNALS = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. At most ``rows_per_label`` texts per label are collected, sampled by a hash of their id."""

    rows_per_label: int = 1500
    landmarks: int = 768
    cost: float = 10.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    machine: KernelMachine
    curve: tuple[float, ...] = (-10.0, 0.0, 0.0)


class ToxicityScorer:
    """Scores texts from 0 to 1, caching per-word margins across calls."""

    def __init__(self, model: ToxicityModel):
        margin_scorer = MarginScorer(model.machine)
        self._memo = WordCache(lambda words: pa.array(margin_scorer(words)))
        self._curve = np.array(model.curve)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return _logistic(self.signals(texts) @ self._curve)

    def signals(self, texts: pa.Array) -> np.ndarray:
        """Return each text's features: an intercept, log1p(toxic word count) and log1p(toxic words per 100 words)."""
        features = np.ones((len(texts), _NUM_SIGNALS))
        for batch in iter_slice_bounds(texts):
            words = _words(texts[batch])
            n_words = np.diff(words.offsets)
            n_toxic = np.bincount(
                words.owners(),
                np.clip(self._memo(words.values).to_numpy() + 0.25, 0, 1),
                len(n_words),
            )
            features[batch, 1:] = np.log1p(
                [n_toxic, 100 * n_toxic / np.maximum(n_words, 100)]
            ).T
        return features


def fit_model(
    texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Split labelled texts into sentences, fit the SVM on those, then fit the logistic regression on the texts."""
    word_counts = _SentenceWordCounts(texts, is_toxic)
    toxic_ids = word_counts.telling_words()
    if not len(toxic_ids):
        return ToxicityModel(KernelMachine(config.kernel))
    svm = _fit_kernel_machine(word_counts, toxic_ids, config)
    features = ToxicityScorer(ToxicityModel(svm)).signals(
        texts.filter(word_counts.is_original)
    )
    return ToxicityModel(
        svm, _fit_logistic_regression(features, is_toxic[word_counts.is_original])
    )


class _SentenceWordCounts:
    """Document frequency of each word, counted separately for toxic and clean sentences.

    Sentences inherit the label of their text. Duplicates would make all of their words look discriminative, so
    sentences are deduplicated, and a text is dropped if most of its sentences have been seen before.
    """

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray):
        sentences = pc.split_pattern_regex(texts.fill_null(""), _SENTENCE_END_PATTERN)
        parents = pc.list_parent_indices(sentences).to_numpy()
        unique_idx = np.unique(
            sentences.flatten().dictionary_encode().indices, return_index=True
        )[1]
        self.is_original = 2 * np.bincount(
            parents[unique_idx], minlength=len(texts)
        ) >= np.bincount(parents)
        unique_idx = unique_idx[self.is_original[parents[unique_idx]]]

        words = _words(sentences.flatten().take(unique_idx))
        encoded = words.values.dictionary_encode()
        self.vocabulary = encoded.dictionary
        size = len(encoded.dictionary)
        text_ids, word_ids = np.divmod(
            np.unique(parents[unique_idx][words.owners()] * size + encoded.indices),
            max(size, 1),
        )
        self.toxic, self.clean = (
            np.bincount(word_ids[is_toxic[text_ids] == label], minlength=size)
            for label in (True, False)
        )

    def telling_words(self) -> np.ndarray:
        """Return the vocabulary indices of the discriminative words, most frequent first.

        Most words in a toxic sentence are harmless, so selection is greedy: take all words containing the most
        discriminative substring, then repeat on the remaining words. With few examples, the threshold is lowered
        relative to the best substring's score.
        """
        selected = np.zeros(len(self.vocabulary), bool)
        if not (self.toxic.any() and self.clean.any()):
            return np.flatnonzero(selected)
        toxic_share = self.toxic.sum() / (self.toxic.sum() + self.clean.sum())
        word_ids, codes, _ = _SUBSTRING_KERNEL.entries(self.vocabulary)
        threshold = None
        while len(word_ids):
            codes = np.unique(codes, return_inverse=True)[1]
            g_stats = _compute_g_statistic(
                np.bincount(codes, self.toxic[word_ids]),
                np.bincount(codes, self.clean[word_ids]),
                toxic_share,
            )
            threshold = threshold or min(_MIN_G_STATISTIC, 0.6 * g_stats.max())
            if g_stats.max() <= threshold:
                break
            selected[word_ids[codes == g_stats.argmax()]] = True
            remaining = ~selected[word_ids] & (g_stats[codes] > threshold)
            word_ids = word_ids[remaining]
            codes = codes[remaining]
        toxic_ids = np.flatnonzero(
            selected & (self.toxic / toxic_share > 2 * self.clean / (1 - toxic_share))
        )
        return toxic_ids[np.argsort(-self.toxic[toxic_ids], kind="stable")]


def _compute_g_statistic(
    toxic: np.ndarray, clean: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Return the G statistic of the counts, or 0 where the toxic-to-clean frequency ratio is below ``_MIN_ODDS``."""
    terms = ((toxic, toxic_share), (clean, 1 - toxic_share))
    statistic = 2 * sum(
        observed * np.log(np.maximum(observed, 1) / (share * (toxic + clean)))
        for observed, share in terms
    )
    return np.where(
        toxic / toxic_share >= _MIN_ODDS * clean / (1 - toxic_share), statistic, 0
    )


def _fit_kernel_machine(
    word_counts: _SentenceWordCounts, toxic_ids: np.ndarray, config: TrainingConfig
) -> KernelMachine:
    """Fit the SVM with hard negative mining.

    Nearly all clean words lie far from the margin, so each pass adds only those the previous model scored highest.
    """
    top_toxic = word_counts.vocabulary.take(toxic_ids[: config.landmarks // 2])
    # The kernel treats all inserted characters alike, so one placeholder that occurs in no word covers them all.
    obfuscated = [
        f"{word[:i]}_{word[i:]}"
        for word in top_toxic.to_pylist()
        for i in range(1, len(word))
    ]
    positives = pa.concat_arrays(
        [word_counts.vocabulary.take(toxic_ids), pa.array(obfuscated, top_toxic.type)]
    )
    positive_costs = np.append(
        np.sqrt(word_counts.toxic[toxic_ids]), np.full(len(obfuscated), 0.25)
    )

    clean_ids = np.setdiff1d(np.flatnonzero(word_counts.clean), toxic_ids)
    clean_words = word_counts.vocabulary.take(clean_ids)
    clean_costs = np.sqrt(word_counts.clean[clean_ids])
    negative_idx = np.argsort(-clean_costs, kind="stable")[: _NEGATIVES_PER_PASS // 2]
    svm = KernelMachine(
        config.kernel, tuple(top_toxic.to_pylist()), (1.0,) * len(top_toxic)
    )
    hardness = np.zeros(len(clean_ids))
    for _ in range(_MINING_PASSES):
        by_margin = np.argsort(-MarginScorer(svm)(clean_words), kind="stable")
        hardness[by_margin] = np.maximum(
            hardness[by_margin], 1 / np.arange(1, len(clean_ids) + 1)
        )
        negative_idx = np.union1d(negative_idx, by_margin[:_NEGATIVES_PER_PASS])
        hard_negatives = clean_words.take(
            np.argsort(-hardness, kind="stable")[: config.landmarks - len(top_toxic)]
        )
        svm = KernelMachine.fit(
            config.kernel,
            words=pa.concat_arrays([positives, clean_words.take(negative_idx)]),
            signs=np.repeat([1, -1], [len(positives), len(negative_idx)]),
            costs=config.cost * np.append(positive_costs, clean_costs[negative_idx]),
            landmarks=pa.concat_arrays([top_toxic, hard_negatives]),
        )
    return svm


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, ridge: float = 0.1
) -> tuple[float, ...]:
    """Fit an L2-regularised logistic regression with Newton's method and return its weights."""
    weights = np.zeros(_NUM_SIGNALS)
    for _ in range(30):
        scores = _logistic(features @ weights)
        hessian = (features.T * scores * (1 - scores)) @ features + ridge * np.eye(
            _NUM_SIGNALS
        )
        weights += np.linalg.solve(
            hessian, features.T @ (is_toxic - scores) - ridge * weights
        )
    return tuple(weights.tolist())


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _words(texts: pa.Array) -> Words:
    """Tokenize texts: strip punctuation, merge spelt-out words and split very long words into overlapping windows."""
    words = Words.of(texts, punctuation="")
    is_single_char = np.append(pc.utf8_length(words.values).to_numpy() == 1, False)
    continues_run = np.append(False, is_single_char[1:] & is_single_char[:-1])
    continues_run[words.offsets] = False
    run_ids = np.cumsum(~continues_run)
    is_start = ~continues_run | (np.bincount(run_ids)[run_ids] < _SPELT_OUT_LETTERS)
    data, byte_offsets = get_text_buffers(words.values)
    values = to_binary_array(data, byte_offsets[is_start]).view(pa.large_string())
    offsets = lengths_to_offsets(is_start)[words.offsets]

    is_long = pc.utf8_length(values).to_numpy() > _WINDOW_CHARS
    if not is_long.any():
        return Words(values, offsets)
    windows = [_split_into_windows(word) for word in values.filter(is_long).to_pylist()]
    counts = np.ones(len(values), np.int64)
    counts[is_long] = list(map(len, windows))
    source_idx = np.repeat(np.arange(len(values)), counts)
    source_idx[np.repeat(is_long, counts)] = len(values) + np.arange(
        counts[is_long].sum()
    )
    extended = pa.concat_arrays(
        [values, pa.array(windows, pa.list_(pa.large_string())).flatten()]
    )
    return Words(extended.take(source_idx), lengths_to_offsets(counts)[offsets])


def _split_into_windows(word: str) -> list[str]:
    return [
        word[start : start + _WINDOW_CHARS]
        for start in range(0, len(word) - _WINDOW_CHARS // 2, _WINDOW_CHARS // 2)
    ]
