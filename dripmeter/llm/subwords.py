"""A text classifier on averaged embeddings of hashed words and character n-grams.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from dripmeter.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    chunk_slices,
    concat_ranges,
    rolling_hashes,
    segment_sums,
)
from dripmeter.llm.strings import ByteStrings

# Two buckets are reserved. Including the end-of-text marker in the average encodes text length.
# All consecutive repeats of a word share one feature, so the model generalizes to unseen words.
_END, _STUTTER = range(2)
_RESERVED_BUCKETS = 2
# Feature extraction needs dozens of times the memory of its input, so it runs in chunks.
FEATURE_BYTES = 1 << 19


@dataclass(frozen=True)
class SubwordConfig:
    """Settings for feature hashing (words, word bigrams, character n-grams) and training."""

    buckets: int = 1 << 19
    dimensions: int = 8
    gram_sizes: tuple[int, ...] = (2, 3, 4)
    epochs: int = 6
    learning_rate: float = 0.5
    seed: int = 0

    def bucket(self, hashes: np.ndarray) -> np.ndarray:
        scaled = (hashes >> np.uint64(32)) * np.uint64(
            self.buckets - _RESERVED_BUCKETS
        ) >> np.uint64(32)
        return scaled.astype(np.int32) + _RESERVED_BUCKETS


class SubwordFeatures:
    """Hashed features for a batch of texts. Subword buckets are computed once per distinct word."""

    def __init__(self, texts: ByteStrings, settings: SubwordConfig):
        words = texts.words()
        self.settings = settings
        self.offsets = words.offsets
        self.words, vocabulary = words.numbered()
        self.vocabulary = ByteStrings.of(vocabulary)
        self._hashes = self.vocabulary.hashes()

        prev_ids = np.roll(self.words, 1)
        prev_ids[words.offsets[:-1][words.counts > 0]] = len(vocabulary)
        bigrams = (
            np.append(self._hashes, GOLDEN_RATIO_64)[prev_ids] * GOLDEN_RATIO_64
            + self._hashes[self.words]
        )
        self.pairs = np.where(
            prev_ids == self.words, _STUTTER, settings.bucket(mix64(bigrams))
        )

    def subwords(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word ids, buckets) arrays for whole words, then for each n-gram size."""
        yield np.arange(len(self.vocabulary)), self.settings.bucket(self._hashes)
        # A space marks both ends of a word.
        padded = np.insert(
            self.vocabulary.data, self.vocabulary.offsets, ord(" ")
        ).tobytes()
        code_points = np.frombuffer(
            padded.decode(errors="replace").encode("utf-32-le"), "<u4"
        )
        word_ids = np.cumsum(code_points == ord(" "), dtype=np.int32) - 1
        for size in self.settings.gram_sizes:
            hashes = rolling_hashes(code_points.astype(np.uint64), size)
            start_ids = word_ids[: len(hashes)]
            in_word = (start_ids == word_ids[max(size - 2, 0) :][: len(hashes)]) & (
                start_ids < word_ids[-1]
            )
            yield start_ids[in_word], self.settings.bucket(hashes[in_word])

    def averages(self, weights: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``weights`` over each text's features."""
        totals, counts = np.zeros((2, len(self.vocabulary)))
        for word_ids, buckets in self.subwords():
            totals += np.bincount(word_ids, weights[buckets], len(totals))
            counts += np.bincount(word_ids, minlength=len(counts))
        text_totals = (
            segment_sums(totals[self.words] + weights[self.pairs], self.offsets)
            + weights[_END]
        )
        return text_totals / (segment_sums(counts[self.words] + 1, self.offsets) + 1)

    def shares(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their relative frequencies."""
        word_ids, buckets = map(np.concatenate, zip(*self.subwords()))
        buckets = buckets[np.argsort(word_ids, kind="stable")]
        sizes = np.bincount(word_ids)
        starts = sizes_to_offsets(sizes)
        for start, stop in pairwise(self.offsets):
            text_words = self.words[start:stop]
            features = (
                buckets[concat_ranges(starts[text_words], sizes[text_words])],
                self.pairs[start:stop],
                [_END],
            )
            distinct, counts = np.unique(np.concatenate(features), return_counts=True)
            yield distinct.astype(np.int32), (counts / counts.sum()).astype(np.float32)


@dataclass(frozen=True)
class SubwordModel:
    """Mean-pooled bucket embeddings followed by a softmax layer over labels 0 and 1."""

    settings: SubwordConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: ByteStrings, labels: np.ndarray, settings: SubwordConfig
    ) -> SubwordModel:
        """Train with per-example SGD on cross-entropy loss and a linearly decaying learning rate."""
        rng = np.random.default_rng(settings.seed)
        embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
        output = rng.normal(0, settings.dimensions**-0.5, (2, settings.dimensions))
        output = output.astype(np.float32)
        bias = np.zeros(2, np.float32)

        chunks = (
            ByteStrings.of(texts.arrow()[rows])
            for rows in chunk_slices(texts.sizes, FEATURE_BYTES)
        )
        examples = [
            example
            for chunk in chunks
            for example in SubwordFeatures(chunk, settings).shares()
        ]
        order = np.concatenate(
            [rng.permutation(len(texts)) for _ in range(settings.epochs)]
        )
        rates = np.linspace(
            settings.learning_rate, 0, len(order), endpoint=False
        ).tolist()
        for example, rate in zip(order, rates):
            buckets, freqs = examples[example]
            vectors = embeddings.take(buckets, axis=0)
            hidden = freqs @ vectors
            error = _softmax(output @ hidden + bias)
            error[labels[example]] -= 1
            # Normalize both updates by their input so that long and short texts contribute equally.
            update = np.outer(freqs * (rate / (freqs @ freqs)), error @ output)
            embeddings[buckets] = vectors - update
            error *= rate / settings.dimensions / (1 + hidden @ hidden)
            output -= np.outer(error, hidden)
            bias -= error
        return cls(settings, embeddings, output, bias)

    def scorer(self) -> Scorer:
        weight_diff = self.output[1] - self.output[0]
        return Scorer(
            self.settings, self.embeddings @ weight_diff + (self.bias[1] - self.bias[0])
        )


@dataclass(frozen=True)
class Scorer:
    """An inference model. Averaging is linear, so both layers reduce to one weight per bucket."""

    settings: SubwordConfig
    log_odds: np.ndarray

    def probabilities(self, texts: ByteStrings) -> np.ndarray:
        """Return the softmax probability of label 1 for each text."""
        return np.exp(
            -np.logaddexp(
                0, -SubwordFeatures(texts, self.settings).averages(self.log_odds)
            )
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max())
    return weights / weights.sum()
