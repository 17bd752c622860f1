"""A convolutional text classifier (Kim 2014) in NumPy.

Each text is an array with one row of feature hashes per word. A word's embedding is the sum of its
features' rows in a hashed embedding table. The network applies convolution filters of several
widths, followed by global max pooling and a logistic output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.batches import lengths_to_offsets

_WINDOWS_AT_ONCE = 1 << 14
_MIN_TRAINING_TEXTS = 100

# Embedding row reserved for padding and unknown features. It is always zero.
_BLANK = 0


@dataclass(frozen=True)
class TrainingConfig:
    table_bits: int = 18
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    n_steps: int = 600
    batch_texts: int = 32
    learning_rate: float = 0.1
    embedding_rate: float = 0.05
    seed: int = 0


@dataclass
class ConvNet:
    """A text CNN with hashed embeddings.

    `owners` stores the hash assigned to each row of `embeddings`; colliding hashes are treated as
    unknown. Without this check, a long text would eventually collide with a predictive word's row,
    and max pooling would amplify the error. Each filter is a flat row spanning the widest window.
    """

    owners: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ConvNet":
        """Minimise the logistic loss on boolean labels. With only one class, scores are constant."""
        rng = np.random.default_rng(config.seed)
        widths = np.repeat(config.widths, config.filters_per_width)
        filter_mask = (
            np.repeat(np.arange(max(widths)), config.dimensions) < widths[:, None]
        )
        model = cls._initial(texts, labels, filter_mask, config, rng)
        if labels.all() or not labels.any():
            model.filters[:] = 0
            return model
        dense_params = (model.filters, model.biases, model.weights, model.intercept)
        grad_sq_sums = [np.full_like(param, 1e-4) for param in dense_params]
        for _ in range(config.n_steps):
            batch = rng.integers(len(texts), size=config.batch_texts)
            grads, rows, embedding_grads = model.gradients(
                [texts[i] for i in batch], labels[batch]
            )
            grads[0] *= filter_mask
            for param, grad_sq_sum, grad in zip(dense_params, grad_sq_sums, grads):
                grad_sq_sum += grad**2
                param -= config.learning_rate * grad / np.sqrt(grad_sq_sum)
            np.subtract.at(
                model.embeddings, rows, config.embedding_rate * embedding_grads
            )
            model.embeddings[_BLANK] = 0
        return model

    def scores(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the positive-class probability for each text, without truncating long texts."""
        rows, offsets = self._laid_out(texts)
        pooled = np.full((len(self.filters), len(texts)), -np.inf, np.float32)
        for start in range(0, offsets[-1], _WINDOWS_AT_ONCE):
            end = min(start + _WINDOWS_AT_ONCE, offsets[-1])
            feature_maps = (
                self.filters @ self._windows(rows[start : end + self._width - 1]).T
            )
            text_slice = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, end),
            )
            maxima = np.maximum.reduceat(
                feature_maps, np.maximum(offsets[text_slice] - start, 0), axis=1
            )
            pooled[:, text_slice] = np.maximum(pooled[:, text_slice], maxima)
        return self._output(np.maximum(pooled.T + self.biases, 0))

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the mean loss.

        Returns the dense gradients (filters, biases, weights and intercept), the indices of the
        affected embedding rows, and the gradients for those rows.
        """
        rows, offsets = self._laid_out(texts)
        windows = self._windows(rows)
        feature_maps = self.filters @ windows.T
        max_indices = np.array(
            [
                a + feature_maps[:, a:b].argmax(axis=1)
                for a, b in zip(offsets, offsets[1:])
            ]
        )
        hidden = np.maximum(
            feature_maps[np.arange(len(self.filters)), max_indices] + self.biases, 0
        )
        logit_grads = (self._output(hidden) - labels) / len(texts)
        pooled_grads = logit_grads[:, None] * self.weights * (hidden > 0)
        grads = [
            np.einsum("tf,tfw->fw", pooled_grads, windows[max_indices]),
            pooled_grads.sum(axis=0),
            logit_grads @ hidden,
            logit_grads.sum(keepdims=True),
        ]
        active_rows = rows[(max_indices[..., None] + np.arange(self._width)).ravel()]
        embedding_grads = (pooled_grads[..., None] * self.filters).reshape(
            len(active_rows), 1, -1
        )
        return grads, active_rows, embedding_grads.astype(self.embeddings.dtype)

    @classmethod
    def _initial(
        cls,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        filter_mask: np.ndarray,
        config: TrainingConfig,
        rng: np.random.Generator,
    ) -> "ConvNet":
        """Initialise embedding dimension 0 with feature scores, and weight it in every filter.

        Max pooling only passes a gradient to each filter's top window. With random initialisation,
        that window rarely holds the one predictive word among hundreds, so the network overfits.
        For the same reason, the other dimensions are initialised close to zero for rare features.
        """
        hashes, doc_freq, feature_scores = _score_features(texts, labels)
        n_rows = 1 << config.table_bits
        ranked_indices = np.lexsort((-doc_freq, -feature_scores))
        rows, first_indices = np.unique(
            hashes[ranked_indices] & (n_rows - 1), return_index=True
        )
        selected = ranked_indices[first_indices]
        row_hashes = np.zeros(n_rows, np.int32)
        row_hashes[rows] = hashes[selected]
        init_std = (
            0.1
            * doc_freq[selected, None]
            / (doc_freq[selected, None] + _MIN_TRAINING_TEXTS)
        )
        embeddings = np.zeros((n_rows, config.dimensions), np.float32)
        embeddings[rows] = init_std * rng.normal(size=(len(rows), config.dimensions))
        embeddings[rows, 0] = feature_scores[selected]
        embeddings[_BLANK] = 0
        filters = rng.normal(0, 0.1, filter_mask.shape)
        filters[:, 0] += 0.5
        log_odds = np.log((labels.sum() + 1) / ((~labels).sum() + 1))
        # Start the biases well above zero so that early updates cannot leave every ReLU dead.
        biases = np.full(len(filters), 0.5)
        weights = np.full(len(filters), 0.1)
        dense_params = (
            filters * filter_mask,
            biases,
            weights,
            [log_odds - biases @ weights],
        )
        return cls(
            row_hashes,
            embeddings,
            *(np.array(param, np.float32) for param in dense_params)
        )

    @property
    def _width(self) -> int:
        return self.filters.shape[1] // self.embeddings.shape[1]

    def _laid_out(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return embedding row indices and text offsets, padded so no window spans two texts."""
        padding = np.zeros((max(self._width - 1, 1), texts[0].shape[1]), np.int32)
        hashes = np.concatenate(
            [part for text in texts for part in (padding, text)] + [padding]
        )
        rows = hashes & (len(self.owners) - 1)
        rows[self.owners.take(rows) != hashes] = _BLANK
        return rows, lengths_to_offsets([len(padding) + len(text) for text in texts])

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        vectors = sum(self.embeddings.take(column, axis=0) for column in rows.T)
        all_windows = sliding_window_view(vectors.ravel(), self.filters.shape[1])
        return np.ascontiguousarray(all_windows[:: vectors.shape[1]])

    def _output(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden.astype(float) @ self.weights + self.intercept
        return (1 + np.tanh(logits / 2)) / 2


def _score_features(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the hashes, document frequencies and scores of features found in at least two texts.

    The score is how far the Wilson lower bound of a feature's positive rate exceeds the base rate,
    scaled to [0, 1].
    """

    def count_doc_frequencies(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes_per_text = [
            np.empty(0, np.int32),
            *(np.unique(texts[i]) for i in indices),
        ]
        return np.unique(np.concatenate(hashes_per_text), return_counts=True)

    hashes, n = count_doc_frequencies(np.arange(len(texts)))
    pos_hashes, pos_counts = count_doc_frequencies(np.flatnonzero(labels))
    n_pos = np.zeros(len(hashes))
    n_pos[np.searchsorted(hashes, pos_hashes)] = pos_counts
    z = 3
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    lower_bound = (
        n_pos + z * z / 2 - z * np.sqrt(n_pos * (1 - n_pos / n) + z * z / 4)
    ) / (n + z * z)
    return (
        hashes[n > 1],
        n[n > 1],
        np.maximum(lower_bound - base_rate, 0)[n > 1] / (1 - base_rate),
    )
