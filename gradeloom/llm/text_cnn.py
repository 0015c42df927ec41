"""A convolutional text classifier in NumPy.

The architecture follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014):
word embeddings, filters of several widths, max pooling over the full text, and a logistic output.
It uses feature hashing instead of a vocabulary. A word's embedding is the sum of a few hash bucket
embeddings, one for the word and one per stem, so it generalises to unseen forms of known words.

Each filter keeps its top k activations, as in the k-max pooling of Kalchbrenner et al. (2014), so
a single isolated match in a long text contributes less than several matches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradeloom.llm.batches import (
    hash_strings,
    index_words,
    parent_indices,
    pad_segments,
)

_WORD_SEPARATOR_PATTERN = r"[^\pL\pN\pM]+"
_STEM_LENGTHS = (4, 6)
BUCKETS_PER_WORD = 1 + len(_STEM_LENGTHS)

# Chunk sizes: word positions per convolution, and texts per embedding index lookup.
_PLACES_PER_STEP = 2**15
_TEXTS_PER_STEP = 250

# A predictive bucket is assumed to be this many times as frequent in class 1 as in class 0.
_LIFT = 12

# Log-odds are divided by this temperature so that training also explores uncertain buckets.
_TEMPERATURE = 4


@dataclass(frozen=True)
class CnnSettings:
    """Architecture and training hyperparameters."""

    dimensions: int = 16
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    maxima: int = 3
    steps: int = 250
    batch_size: int = 32
    learning_rate: float = 0.1
    word_dropout: float = 0.1
    seed: int = 0


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of hash buckets per word, and the word count of each text."""
    words = index_words(
        pc.split_pattern_regex(pc.utf8_lower(texts), _WORD_SEPARATOR_PATTERN)
    )
    stems = (
        pc.utf8_slice_codeunits(words.distinct, 0, length) for length in _STEM_LENGTHS
    )
    forms = enumerate([words.distinct, *stems])
    buckets = np.stack(
        [hash_strings(form) + np.uint64(salt) for salt, form in forms], axis=1
    )
    return buckets.astype(np.int32)[words.codes], words.counts


class TextCnn:
    """A text CNN and its weights. Use ``train_cnn`` to create one.

    Only ``buckets`` seen in training have an embedding, so the hash space can be large enough to
    make collisions negligible. All others map to row 0, which stays zero and is also the padding.
    """

    def __init__(
        self, buckets: np.ndarray, bucket_weights: np.ndarray, settings: CnnSettings
    ):
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self.reach = int(widths.max())
        self.buckets = buckets
        # All filters are zero-padded to the maximum width.
        self.taps = (np.arange(self.reach)[:, None] < widths)[:, None, :]

        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.embeddings = sample_normal(0.02, len(buckets) + 1, settings.dimensions)
        self.filters = (
            sample_normal(0.2, self.reach, settings.dimensions, len(widths)) * self.taps
        )
        # Start unknown words just below zero, since the ReLU gradient is undefined at zero.
        self.filter_biases = np.full(len(widths), -0.01, np.float32)
        self.output = sample_normal(0.1 / settings.maxima, settings.maxima, len(widths))
        self.output_bias = np.full(1, -3, np.float32)
        # Gradients only flow through a filter's top activations, which in a long text would rarely
        # fall on a predictive word. Initialise one filter per width to detect predictive buckets.
        self.embeddings[0] = 0
        self.embeddings[1:, 0] = bucket_weights
        self.filters[0, 0, :: settings.filters_per_width] = 1
        self.output[:, :: settings.filters_per_width] = 1 / settings.maxima

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text, without truncation."""
        buckets, counts = hash_words(texts)
        padding = self.reach - 1
        rows = pad_segments(self.rows_of(buckets), counts, padding)
        is_word = pad_segments(np.ones(len(buckets), bool), counts, padding)
        text_ids = parent_indices(counts + padding)
        pooled = np.zeros((len(texts), *self.output.shape), np.float32)
        for offset in range(0, len(rows) - padding, _PLACES_PER_STEP):
            activations = self.convolve(
                rows[offset : offset + _PLACES_PER_STEP + padding]
            )
            chunk = slice(offset, offset + len(activations))
            activations[~is_word[chunk]] = 0
            starts = np.flatnonzero(np.diff(text_ids[chunk], prepend=-1))
            for text_id, segment in zip(
                text_ids[chunk][starts], np.split(activations, starts[1:])
            ):
                candidates = np.concatenate([pooled[text_id], segment])
                pooled[text_id] = np.take_along_axis(
                    candidates, self._peaks(candidates), axis=0
                )
        return self._probabilities(pooled)

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Return each bucket's row index in ``embeddings``."""
        indices = pc.index_in(
            pa.array(buckets.ravel()), pa.array(self.buckets)
        ).fill_null(-1)
        return (indices.to_numpy() + 1).reshape(buckets.shape)

    def convolve(self, rows: np.ndarray) -> np.ndarray:
        """Apply every filter at each position where the widest filter fits."""
        embedded = self._embed(rows)
        num_positions = len(rows) - self.reach + 1
        activations = embedded[:num_positions] @ self.filters[0] + self.filter_biases
        for tap in range(1, self.reach):
            activations += embedded[tap : tap + num_positions] @ self.filters[tap]
        return activations

    def learn(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, rate: float
    ) -> None:
        """Run one SGD step on the cross-entropy loss of texts given as padded embedding indices."""
        offsets = np.arange(self.reach)
        positions = np.stack([self._peaks(self.convolve(rows)) for rows in texts])
        windows = np.stack(
            [rows[pos[:, :, None] + offsets] for rows, pos in zip(texts, positions)]
        )
        embedded = self._embed(windows)
        activations = (
            np.einsum("bkftd,tdf->bkf", embedded, self.filters) + self.filter_biases
        )
        pooled = np.maximum(activations, 0)
        grad_logits = (self._probabilities(pooled) - labels).astype(np.float32) / len(
            texts
        )
        grad_conv = np.multiply.outer(grad_logits, self.output) * (pooled > 0)
        grad_embedded = np.einsum("bkf,tdf->bkftd", grad_conv, self.filters)
        self.output -= rate * np.tensordot(grad_logits, pooled, 1)
        self.output_bias -= rate * grad_logits.sum()
        self.filters -= (
            rate * np.einsum("bkf,bkftd->tdf", grad_conv, embedded) * self.taps
        )
        self.filter_biases -= rate * grad_conv.sum(axis=(0, 1))
        for weights, grads in zip(self.embeddings.T, np.moveaxis(grad_embedded, -1, 0)):
            np.subtract.at(
                weights, windows.ravel(), rate * grads.repeat(BUCKETS_PER_WORD)
            )
        self.embeddings[0] = 0

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        return sum(
            self.embeddings.take(column, 0) for column in np.moveaxis(rows, -1, 0)
        )

    def _peaks(self, activations: np.ndarray) -> np.ndarray:
        """Return the positions of each filter's top k activations, largest first."""
        remaining = activations.T.copy()
        positions = np.empty(self.output.shape, np.intp)
        for rank_positions in positions:
            rank_positions[:] = remaining.argmax(axis=1)
            remaining[np.arange(len(remaining)), rank_positions] = -np.inf
        return positions

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return _sigmoid(
            (pooled * self.output).sum(axis=(1, 2), dtype=float) + self.output_bias
        )


def train_cnn(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    settings: CnnSettings = CnnSettings(),
) -> TextCnn:
    """Train a CNN on texts, each given as its ``hash_words`` rows, and their boolean labels.

    If either class has no examples, training is skipped and every text scores about 0.05.
    """
    class_indices = [np.flatnonzero(~labels), np.flatnonzero(labels)]
    if not all(map(len, class_indices)):
        return TextCnn(np.empty(0, np.int32), np.empty(0), settings)
    model = TextCnn(*_compute_bucket_weights(texts, labels), settings)
    texts = list(_to_embedding_indices(texts, model))
    rng = np.random.default_rng(settings.seed)
    padding = np.zeros((model.reach - 1 + settings.maxima, BUCKETS_PER_WORD), np.int32)

    def dropout_and_pad(rows: np.ndarray) -> np.ndarray:
        keep_mask = rng.random(rows.shape, np.float32) >= settings.word_dropout
        return np.concatenate([rows * keep_mask, padding])

    for _ in range(settings.steps):
        batch = np.concatenate(
            [rng.choice(idx, settings.batch_size // 2) for idx in class_indices]
        )
        targets = labels[batch].astype(np.float32)
        model.learn(
            [dropout_and_pad(texts[i]) for i in batch], targets, settings.learning_rate
        )
    return model


def _to_embedding_indices(
    texts: Sequence[np.ndarray], model: TextCnn
) -> Iterator[np.ndarray]:
    for start in range(0, len(texts), _TEXTS_PER_STEP):
        chunk = texts[start : start + _TEXTS_PER_STEP]
        ends = np.cumsum([len(text) for text in chunk])
        yield from np.split(model.rows_of(np.concatenate(chunk)), ends[:-1])


def _compute_bucket_weights(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets found in more than one text, and the probability that each is predictive.

    The null hypothesis is that a bucket follows the overall class distribution of words. With so
    many buckets some look predictive by chance, so the prior odds are one over the bucket count.
    The evidence from a positive text is discounted when another of its buckets explains the label
    better; otherwise every rare word in a text with many near duplicates would look predictive.
    """
    text_buckets = [np.unique(text) for text in texts]
    buckets, doc_freq = np.unique(np.concatenate(text_buckets), return_counts=True)
    positive_texts = [
        np.searchsorted(buckets, hashes) for hashes in compress(text_buckets, labels)
    ]
    positive_freq = np.bincount(np.concatenate(positive_texts), minlength=len(buckets))
    positive_rate = (positive_freq.sum() + 1) / (doc_freq.sum() + 2)
    overall_lift = positive_rate * _LIFT + 1 - positive_rate
    log_lift = np.log(_LIFT / overall_lift)
    negative_evidence = (positive_freq - doc_freq) * np.log(overall_lift)
    evidence = np.maximum(positive_freq * log_lift + negative_evidence, 0)
    soft_counts = np.zeros(len(buckets))
    for indices in positive_texts:
        soft_counts[indices] += evidence[indices] / evidence[indices].max(initial=1)
    is_recurring = doc_freq > 1
    log_odds = soft_counts * log_lift + negative_evidence - np.log1p(is_recurring.sum())
    return buckets[is_recurring], _sigmoid(log_odds[is_recurring] / _TEMPERATURE)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
