"""Batched NumPy implementation of a log-bilinear language model (Mnih and Hinton, 2007)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Tokens in a group share noise samples, so the samples can be scored with one matrix product.
GROUP_TOKENS = 32
BATCH_GROUPS = 64
NOISE_SAMPLES = 16
BLOCK_TOKENS = 16_384
BLOCK_CONTEXTS = 64


@dataclass(frozen=True)
class LogBilinear:
    """The network architecture. Parameters are passed as one flat vector to simplify averaging.

    The predicted embedding is the sum of the previous ``context`` class embeddings, each multiplied
    by its position matrix. A class's logit is the dot product of the predicted embedding and its
    output embedding, plus its bias and the log of its ``prior``. An untrained network therefore
    approximates the prior.
    """

    prior: np.ndarray
    context: int
    dimensions: int

    def initial(self, seed: int) -> np.ndarray:
        size = sum(rows * columns for rows, columns in self._shapes)
        parameters = (
            np.random.default_rng(seed).normal(0, 0.05, size).astype(np.float32)
        )
        _, position_weights, _, biases = self._unpack(parameters)
        position_weights += np.tile(np.eye(self.dimensions), (self.context, 1))
        biases[:] = 0
        return parameters

    def contexts(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the classes preceding each token, padded with a dedicated start-of-text class."""
        position = np.arange(len(classes)) - np.repeat(
            lengths.cumsum() - lengths, lengths
        )
        lagged_classes = [
            np.where(position >= lag, np.roll(classes, lag), len(self.prior))
            for lag in range(1, self.context + 1)
        ]
        return np.stack(lagged_classes, axis=1)

    def train(
        self,
        parameters: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Run one shuffled Adagrad pass of noise-contrastive estimation (Mnih and Teh, 2012)."""
        parameters, squared_grad_sum = parameters.copy(), np.ones_like(parameters)
        n_groups = math.ceil(len(targets) / GROUP_TOKENS)
        groups = np.resize(rng.permutation(len(targets)), (n_groups, GROUP_TOKENS))
        noise_counts = rng.multinomial(n_groups * NOISE_SAMPLES, self.prior)
        noise = rng.permutation(
            np.arange(len(noise_counts)).repeat(noise_counts)
        ).reshape(n_groups, -1)
        for start in range(0, n_groups, BATCH_GROUPS):
            batch, batch_noise = (
                rows[start : start + BATCH_GROUPS] for rows in (groups, noise)
            )
            batch_contexts = contexts.take(batch.ravel(), axis=0)
            batch_targets = targets.take(batch.ravel())
            gradient = self.nce_gradient(
                parameters, batch_contexts, batch_targets, batch_noise
            )
            squared_grad_sum += gradient * gradient
            parameters -= learning_rate * gradient / np.sqrt(squared_grad_sum)
        return parameters

    def nce_gradient(
        self,
        parameters: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise: np.ndarray,
    ) -> np.ndarray:
        """Compute the NCE loss gradient, contrasting each target with its group's row of ``noise``.

        The noise is sampled from the prior, so the prior cancels out of the odds.
        """
        input_emb, position_weights, output_emb, biases = self._unpack(parameters)
        context_emb = input_emb.take(contexts, axis=0).reshape(len(targets), -1)
        predicted_emb = context_emb @ position_weights
        grouped_emb = predicted_emb.reshape(len(noise), -1, self.dimensions)
        target_emb = output_emb.take(targets, axis=0)
        noise_emb = output_emb.take(noise, axis=0)
        offsets = biases[:, 0] - math.log(noise.shape[1])
        target_error = (
            _sigmoid(
                np.einsum("ij,ij->i", predicted_emb, target_emb) + offsets[targets]
            )[:, None]
            - 1
        )
        noise_error = _sigmoid(grouped_emb @ noise_emb.mT + offsets[noise][:, None])
        grad_predicted = target_error * target_emb + (noise_error @ noise_emb).reshape(
            target_emb.shape
        )

        # Avoid zeros_like: np.add.at is ten times slower with an unpickled dtype object.
        gradient = np.zeros(len(parameters), parameters.dtype.type)
        grad_inputs, grad_positions, grad_outputs, grad_biases = self._unpack(gradient)
        _scatter_add(grad_inputs, contexts, grad_predicted @ position_weights.T)
        grad_positions[:] = context_emb.T @ grad_predicted
        _scatter_add(grad_outputs, targets, target_error * predicted_emb)
        _scatter_add(grad_outputs, noise, noise_error.mT @ grouped_emb)
        _scatter_add(
            grad_biases,
            np.append(targets, noise),
            np.append(target_error, noise_error.sum(axis=1)),
        )
        return gradient

    def log_probabilities(
        self, parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each target's probability, normalised over all classes.

        The softmax is computed once per distinct context, using one matrix product per block.
        """
        input_emb, position_weights, output_emb, biases = self._unpack(parameters)
        offsets = biases[:, 0] + np.log(self.prior).astype(parameters.dtype)
        grid_shape = (len(input_emb),) * self.context
        unique_contexts, inverse = np.unique(
            np.ravel_multi_index(contexts.T, grid_shape), return_inverse=True
        )
        context_emb = input_emb[
            np.stack(np.unravel_index(unique_contexts, grid_shape), axis=1)
        ]
        predicted_emb = context_emb.reshape(len(unique_contexts), -1) @ position_weights

        log_probs = (
            offsets[targets]
            - _log_normalizers(predicted_emb, output_emb, offsets)[inverse]
        )
        for start in range(0, len(targets), BLOCK_TOKENS):
            block = slice(start, start + BLOCK_TOKENS)
            pairs = predicted_emb.take(inverse[block], axis=0), output_emb.take(
                targets[block], axis=0
            )
            log_probs[block] += np.einsum("ij,ij->i", *pairs)
        return log_probs

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        """Shapes of the input embeddings, position matrices, output embeddings and biases."""
        n_classes, dim = len(self.prior), self.dimensions
        return [
            (n_classes + 1, dim),
            (self.context * dim, dim),
            (n_classes, dim),
            (n_classes, 1),
        ]

    def _unpack(self, parameters: np.ndarray) -> list[np.ndarray]:
        views, start = [], 0
        for rows, columns in self._shapes:
            views.append(
                parameters[start : start + rows * columns].reshape(rows, columns)
            )
            start += rows * columns
        return views


def _log_normalizers(
    predicted_emb: np.ndarray, output_emb: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute the log of each softmax denominator.

    Noise-contrastive training keeps these sums near 1, so they are computed directly. Only those
    at risk of float32 overflow or underflow are recomputed with log-sum-exp.
    """
    sums = np.empty(len(predicted_emb))
    output_emb_t = output_emb.T.copy()
    with np.errstate(all="ignore"):
        exp_offsets = np.exp(offsets)
        for start in range(0, len(predicted_emb), BLOCK_CONTEXTS):
            scores = predicted_emb[start : start + BLOCK_CONTEXTS] @ output_emb_t
            sums[start : start + BLOCK_CONTEXTS] = (
                np.exp(scores, out=scores) @ exp_offsets
            )
        log_sums = np.log(sums)
    for row in np.flatnonzero(~(np.abs(log_sums) < 40)):
        log_sums[row] = np.logaddexp.reduce(
            output_emb @ predicted_emb[row] + offsets, dtype=np.float64
        )
    return log_sums


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to ``table[rows]``, accumulating repeats. ``np.add.at`` is fast only in 1-D."""
    flat_indices = np.arange(table.size).reshape(table.shape).take(rows, axis=0)
    np.add.at(table.reshape(-1), flat_indices.ravel(), values.ravel())
