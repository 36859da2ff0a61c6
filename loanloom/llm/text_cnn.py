"""A convolutional text classifier in numpy (Kim, 2014): hashed embeddings, filters of several widths, max pooling.

A word's embedding is the sum of learned rows for the word and its prefixes, so inflected forms share parameters. Max
pooling propagates the gradient to only one position per filter and would rarely find one informative word among
hundreds. Training therefore uses a smooth maximum, which gives every word a gradient, and anneals it to max pooling.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.llm.batches import (
    hash_strings,
    counts_to_offsets,
    concat_ranges,
    split_by_budget,
    split_words,
    get_utf8_buffers,
)

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_WORDS_PER_BATCH = 2**14
_SHRINKAGE_STEPS_PER_EPOCH = 8


@dataclass(frozen=True)
class TextCnnConfig:
    """Architecture and training hyperparameters.

    The pooling temperature is annealed from the first value of ``temperatures`` to the second. Each epoch shrinks
    every embedding by ``sparsity * embedding_rate``, which zeroes out words that occur in positive texts by chance.
    """

    widths: tuple[int, ...] = (1, 2, 3, 5)
    filters_per_width: int = 4
    channels: int = 6
    buckets: int = 2**19
    prefixes: tuple[int, ...] = (4, 6)
    epochs: int = 3
    min_steps: int = 300
    batch_texts: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.02
    damping: float = 0.01
    sparsity: float = 0.2
    temperatures: tuple[float, float] = (2.0, 0.02)
    seed: int = 0


class EncodedTexts(NamedTuple):
    """Dictionary-encoded texts: embedding rows per vocabulary word, flattened word ids, and word counts per text."""

    rows: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shape: TextCnnConfig) -> EncodedTexts:
        data, offsets = get_utf8_buffers(texts)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE)),
        ]
        words, counts = split_words(
            pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
        )
        encoded = words.dictionary_encode()
        lowercased = pc.utf8_lower(encoded.dictionary).dictionary_encode()
        hashes = [hash_strings(lowercased.dictionary)]
        for length in shape.prefixes:
            prefixes = pc.utf8_slice_codeunits(
                lowercased.dictionary, 0, length
            ).dictionary_encode()
            salted = hash_strings(prefixes.dictionary) + np.uint64(
                length << 32 | length
            )
            hashes.append(salted[prefixes.indices.to_numpy()])
        # Use two independent rows per hash so that two words rarely collide on both.
        rows = np.array(
            [
                (values >> shift) % shape.buckets
                for values in hashes
                for shift in (0, 32)
            ],
            np.intp,
        )
        return cls(
            rows, lowercased.indices.to_numpy()[encoded.indices.to_numpy()], counts
        )

    def take(self, indices: np.ndarray) -> EncodedTexts:
        """Return the texts at ``indices``, re-encoded with a vocabulary of only their words."""
        counts = self.counts[indices]
        encoded = pa.array(
            self.numbers[concat_ranges(counts_to_offsets(self.counts)[indices], counts)]
        ).dictionary_encode()
        return EncodedTexts(
            self.rows[:, encoded.dictionary.to_numpy()],
            encoded.indices.to_numpy(),
            counts,
        )


class Gradients(NamedTuple):
    """A batch's summed log loss and its gradients with respect to the dense weights and the embedding ``rows`` used."""

    loss: float
    dense: list[np.ndarray]
    rows: np.ndarray
    embeddings: np.ndarray


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.array([np.bincount(group_ids, channel, n_groups) for channel in values])


class TextCnn:
    """Binary text classifier. Until fitted on both classes, it scores every text with the observed positive rate."""

    def __init__(
        self, shape: TextCnnConfig = TextCnnConfig(), dtype: type = np.float32
    ) -> None:
        widths = np.repeat(shape.widths, shape.filters_per_width)
        self.shape = shape
        # Initialise to zero so that words unseen in training have no effect.
        self.embeddings = np.zeros((shape.buckets, shape.channels), dtype)
        # All widths share one matrix; the trailing positions of narrower filters are masked to zero.
        self.mask = np.repeat(
            np.arange(widths.max()) < widths[:, None], shape.channels, axis=1
        )
        init_std = self.mask / np.sqrt(self.mask.sum(axis=1, keepdims=True))
        self.filters = (
            np.random.default_rng(shape.seed).normal(0, init_std).astype(dtype)
        )
        self.filter_bias = np.ones(len(widths), dtype)
        self.output = np.zeros(len(widths), dtype)
        self.output_bias = np.array([-30.0], dtype)

    @property
    def dense_weights(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text, without truncation."""
        encoded = EncodedTexts.of(texts, self.shape)
        vocab_embeddings = self._embedded(encoded.rows)
        word_offsets = counts_to_offsets(encoded.counts)
        pooled = np.empty((len(texts), len(self.output)), self.output.dtype)
        for start, end in split_by_budget(encoded.counts + 1, _WORDS_PER_BATCH):
            embedded = vocab_embeddings.take(
                encoded.numbers[word_offsets[start] : word_offsets[end]], axis=1
            )
            _, activations, offsets = self._convolved(
                embedded, encoded.counts[start:end]
            )
            pooled[start:end] = np.maximum.reduceat(activations, offsets[:-1], axis=1).T
        return self._probability(np.maximum(pooled + self.filter_bias, 0))

    def _embedded(self, rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(
            sum(self.embeddings.take(indices, axis=0) for indices in rows).T
        )

    def _convolved(
        self, embedded: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sliding windows (one column per position), the filter activations and each text's column offsets.

        Texts are zero-padded, so an empty text still has one position. All other padding is masked out of pooling.
        """
        max_width = max(self.shape.widths)
        offsets = counts_to_offsets(counts + max_width)
        padded = np.zeros((len(embedded), offsets[-1] + max_width), embedded.dtype)
        padded[:, concat_ranges(offsets[:-1], counts)] = embedded
        windows = np.concatenate(
            [padded[:, shift : shift + offsets[-1]] for shift in range(max_width)]
        )
        activations = self.filters @ windows
        ends = offsets[:-1] + np.maximum(counts, 1)
        activations[:, concat_ranges(ends, offsets[1:] - ends)] = -np.inf
        return windows, activations, offsets

    def _probability(self, features: np.ndarray) -> np.ndarray:
        logits = (features * self.output).sum(
            axis=1, dtype=np.float64
        ) + self.output_bias
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))

    def gradients(
        self, batch: EncodedTexts, labels: np.ndarray, temperature: float
    ) -> Gradients:
        """Backpropagate one batch using log-mean-exp pooling, which approaches max pooling as ``temperature`` falls."""
        embedded = self._embedded(batch.rows).take(batch.numbers, axis=1)
        windows, activations, offsets = self._convolved(embedded, batch.counts)
        starts, lengths = offsets[:-1], np.diff(offsets)
        maxima = np.maximum.reduceat(activations, starts, axis=1)
        # Clamp the exponent to avoid subnormal numbers, which make arithmetic many times slower.
        exps = np.exp(
            np.maximum(
                (activations - maxima.repeat(lengths, axis=1)) / temperature, -40
            )
        )
        exp_sums = np.add.reduceat(exps, starts, axis=1)
        pooled = maxima + temperature * np.log(exp_sums / np.maximum(batch.counts, 1))
        features = np.maximum(pooled.T + self.filter_bias, 0)
        errors = self._probability(features) - labels

        grad_pooled = errors[:, None] * self.output * (features > 0)
        grad_activations = exps * (grad_pooled.T / exp_sums).astype(exps.dtype).repeat(
            lengths, axis=1
        )
        grad_windows = (self.filters.T @ grad_activations).reshape(
            -1, len(embedded), offsets[-1]
        )
        grad_positions = grad_windows[0]
        for shift in range(1, len(grad_windows)):
            grad_positions[:, shift:] += grad_windows[shift, :, :-shift]
        grad_words = _sum_by_group(
            batch.numbers,
            grad_positions.take(concat_ranges(starts, batch.counts), axis=1),
            batch.rows.shape[1],
        )
        used_rows = pa.array(batch.rows.ravel()).dictionary_encode()
        grad_rows = _sum_by_group(
            used_rows.indices.to_numpy(),
            np.tile(grad_words, len(batch.rows)),
            len(used_rows.dictionary),
        )

        grad_filters = (grad_activations @ windows.T) * self.mask
        grad_dense = [
            grad_filters,
            grad_pooled.sum(axis=0),
            errors @ features,
            errors.sum(keepdims=True),
        ]
        return Gradients(
            -np.log1p(-np.abs(errors)).sum(),
            grad_dense,
            used_rows.dictionary.to_numpy(),
            grad_rows.T,
        )

    def fit(self, texts: pa.Array, labels: np.ndarray) -> TextCnn:
        """Train the dense weights with Adam and the embeddings with AdaGrad, damped to limit updates for rare words."""
        config = self.shape
        base_rate = float(labels.mean()) if len(labels) else 0.0
        self.output_bias[:] = np.log((base_rate + 1e-6) / (1 - base_rate + 1e-6))
        if base_rate in (0, 1):
            return self
        # Initialise every filter as a positive-class detector, since max pooling can only signal a feature's presence.
        self.output[:] = len(self.output) ** -0.5
        self.output_bias -= self.output @ self.filter_bias

        encoded = EncodedTexts.of(texts, config)
        rng = np.random.default_rng(config.seed)
        n_steps = max(
            config.min_steps, config.epochs * len(labels) // config.batch_texts
        )
        n_epochs = n_steps * config.batch_texts // len(labels) + 1
        shuffled_indices = np.concatenate(
            [rng.permutation(len(labels)) for _ in range(n_epochs)]
        )
        moments = [np.zeros((2, *weight.shape)) for weight in self.dense_weights]
        sum_sq_grads = np.full(config.buckets, config.damping**2)
        used_rows = np.flatnonzero(np.bincount(encoded.rows.ravel()))
        shrink_interval = (
            len(labels) // (_SHRINKAGE_STEPS_PER_EPOCH * config.batch_texts) + 1
        )
        shrinkage = (
            config.sparsity
            * config.embedding_rate
            * min(shrink_interval * config.batch_texts / len(labels), 1)
        )
        for step, temperature in enumerate(
            np.geomspace(*config.temperatures, n_steps).tolist(), start=1
        ):
            if step % shrink_interval == 0:
                self._shrink(used_rows, shrinkage)
            batch_indices = shuffled_indices[
                (step - 1) * config.batch_texts : step * config.batch_texts
            ]
            grads = self.gradients(
                encoded.take(batch_indices), labels[batch_indices], temperature
            )
            sum_sq_grads[grads.rows] += (grads.embeddings**2).mean(axis=1)
            row_lrs = config.embedding_rate / np.sqrt(sum_sq_grads[grads.rows, None])
            self.embeddings[grads.rows] -= row_lrs * grads.embeddings
            lr = config.learning_rate * (1 - 0.9 * step / n_steps)
            for weight, grad, (exp_avg, exp_avg_sq) in zip(
                self.dense_weights, grads.dense, moments, strict=True
            ):
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
                weight -= (
                    lr
                    * exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6)
                )
        return self

    def _shrink(self, rows: np.ndarray, shrinkage: float) -> None:
        """Apply the group lasso proximal step: reduce each row's root mean square by ``shrinkage``, stopping at zero."""
        values = self.embeddings[rows]
        rms = np.sqrt((values**2).mean(axis=1, keepdims=True))
        self.embeddings[rows] = values * np.maximum(
            1 - shrinkage / np.maximum(rms, 1e-12), 0
        )
