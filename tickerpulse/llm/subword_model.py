"""A fastText-style classifier that feeds averaged subword embeddings into a linear softmax (Joulin et al., 2017).

A word's subwords are the word itself and its character 3- to 5-grams, hashed to rows of one embedding table. A
misspelling not seen in training still shares most rows with the correctly spelled word.

Label 1 marks texts that contain the target content, and label 0 those that do not. Each subword's contribution to
label 1 is therefore constrained to be non-negative, so benign words cannot cancel out toxic ones.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerpulse.llm.buffers import lengths_to_offsets, slice_batches, to_byte_buffer

_NGRAM_SIZES = (3, 4, 5)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BATCH_BYTES = 1 << 19
# About 100 words. Shorter texts are padded with zero vectors so that one ambiguous word cannot dominate the score.
_MIN_SUBWORDS = 1500
_MEAN_GAIN = 0.1
_SQUARE_GAIN = 0.02
_NEGLIGIBLE_GRADIENT = 1e-5


class SubwordBags:
    """The matrix that mean-pools each text's subwords, stored as sparse text-by-word and word-by-subword factors."""

    def __init__(self, texts: pa.Array, buckets: int):
        tokenized = pc.ascii_split_whitespace(texts.fill_null(""))
        words = tokenized.flatten().dictionary_encode()
        self._buckets = buckets
        self._words = words.indices.to_numpy()
        self._words_per_text = np.diff(tokenized.offsets)
        self._subwords, self._subwords_per_word = _hash_subwords(
            words.dictionary, buckets
        )
        self._sizes = np.maximum(
            _MIN_SUBWORDS,
            _segment_sums(self._subwords_per_word[self._words], self._words_per_text),
        )

    def average(self, values: np.ndarray) -> np.ndarray:
        """Average per-bucket `values` over each text's subwords. Texts with no subwords get 0."""
        per_word = _segment_sums(values.take(self._subwords), self._subwords_per_word)
        return (
            _segment_sums(per_word.take(self._words), self._words_per_text)
            / self._sizes
        )

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Apply the transpose of `average`, distributing per-text `values` over the buckets."""
        per_word = np.bincount(
            self._words, np.repeat(values / self._sizes, self._words_per_text)
        )
        return np.bincount(
            self._subwords, np.repeat(per_word, self._subwords_per_word), self._buckets
        )


@dataclass(frozen=True)
class SubwordModel:
    """Classifier parameters. `embeddings` has a row per bucket; `weights` and `bias` have a column per label (0, 1)."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return self.probabilities(SubwordBags(texts, len(self.embeddings)))

    def probabilities(self, bags: SubwordBags) -> np.ndarray:
        """Return the probability of label 1 for each bag.

        A two-class softmax depends only on the logit difference, and the linear layer commutes with averaging.
        """
        margins = bags.average(self.evidence()) + np.diff(self.bias)
        return (1 + np.tanh(margins / 2)) / 2

    def evidence(self) -> np.ndarray:
        """Return each bucket's contribution to the logit margin of label 1 over label 0."""
        return self.embeddings @ np.diff(self.weights)[:, 0]

    def gradients(
        self, bags: SubwordBags, labels: np.ndarray, sample_weights: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the weighted cross-entropy loss with respect to embeddings, weights and bias."""
        errors = (self.probabilities(bags) - labels) * sample_weights
        bucket_errors = bags.spread(errors).astype(self.embeddings.dtype)
        sign = np.array([-1, 1])
        embedding_gradient = np.outer(bucket_errors, np.diff(self.weights))
        return [
            embedding_gradient,
            np.outer(bucket_errors @ self.embeddings, sign),
            errors.sum() * sign,
        ]


def train(
    texts: pa.Array,
    labels: np.ndarray,
    buckets: int = 1 << 17,
    dimensions: int = 4,
    steps: int = 200,
    learning_rate: float = 0.2,
    l1_penalty: float = 0.3,
) -> SubwordModel:
    """Jointly train the embeddings and softmax layer with Adam, on mini-batches of the texts in input order.

    Each step also soft-thresholds the embeddings by `l1_penalty` times the maximum step size. A subword therefore
    keeps a non-zero vector only if its gradients agree across batches, which prevents overfitting to rare benign
    words. Vectors that would favour label 0 are set to zero.
    """
    weights = np.random.default_rng(0).normal(size=(dimensions, 2)).astype(np.float32)
    model = SubwordModel(
        np.zeros((buckets, dimensions), np.float32),
        weights,
        np.array([0.01, 0], np.float32),
    )
    if not len(texts):
        return model
    chunks = list(slice_batches([texts], _BATCH_BYTES))
    # Upweight the minority class halfway, on a log scale, towards an equal share of the loss.
    sample_weights = len(chunks) / np.sqrt(
        2 * len(labels) * np.bincount(labels)[labels]
    )
    offsets = lengths_to_offsets([len(chunk) for chunk in chunks])[1:-1]
    batches = list(
        zip(
            [SubwordBags(chunk, buckets) for chunk in chunks],
            np.split(labels, offsets),
            np.split(sample_weights, offsets),
        )
    )
    parameters = [model.embeddings, model.weights, model.bias]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    steps = max(steps, 2 * len(batches))
    for step in range(steps):
        step_size = learning_rate * min(1, 2 * (1 - step / steps))
        gradients = model.gradients(*batches[step % len(batches)])
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += (gradient - first_moment) * _MEAN_GAIN
            second_moment += (gradient * gradient - second_moment) * max(
                1 / (step + 1), _SQUARE_GAIN
            )
            param -= (
                step_size
                * first_moment
                / (np.sqrt(second_moment) + _NEGLIGIBLE_GRADIENT)
            )
        model.embeddings[:] -= np.clip(
            model.embeddings, -step_size * l1_penalty, step_size * l1_penalty
        )
        model.embeddings[model.evidence() < 0] = 0
    return model


def _hash_subwords(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened subword bucket ids and the count per word, ignoring case and surrounding punctuation."""
    normalised = pc.utf8_lower(pc.ascii_trim(words, string.punctuation)).cast(
        pa.string()
    )
    padded = pc.binary_join_element_wise(" ", normalised, " ", "")
    lengths = pc.utf8_length(padded).to_numpy()
    offsets = lengths_to_offsets(lengths)
    chars = np.frombuffer(
        to_byte_buffer(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    chars_left = np.repeat(offsets[1:], lengths) - np.arange(len(chars))
    hashes = np.zeros((len(chars), len(_NGRAM_SIZES) + 1), np.uint32)
    is_valid = np.zeros(hashes.shape, bool)
    rolling_hash = np.zeros_like(chars)
    for size in range(1, _NGRAM_SIZES[-1] + 1):
        rolling_hash = (rolling_hash + np.roll(chars, 1 - size)) * _HASH_MULTIPLIER
        if size in _NGRAM_SIZES:
            (
                hashes[:, _NGRAM_SIZES.index(size)],
                is_valid[:, _NGRAM_SIZES.index(size)],
            ) = (rolling_hash >> 32, chars_left >= size)
    positional_hash = (chars << 32 | chars_left.view(np.uint64)) * _HASH_MULTIPLIER
    hashes[offsets[:-1], -1], is_valid[offsets[:-1], -1] = (
        _segment_sums(positional_hash * (positional_hash >> 32), lengths) >> 32,
        lengths > 2,
    )
    counts = sum(np.maximum(0, lengths - size + 1) for size in _NGRAM_SIZES) + (
        lengths > 2
    )
    return (hashes[is_valid] % np.uint32(buckets)).view(np.int32), counts


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of `values` with the given `lengths`. Segments may be empty."""
    sums = np.zeros(len(lengths), values.dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0]
    )
    return sums
