"""Optimizers. They use only sums over windows, so they work with any partitioning of the data."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from pricecast.operators.lstm import cell
from pricecast.operators.lstm.weights import HIDDEN_UNITS
from pricecast.operators.splits import SEED
from pricecast.validation import require_positive_ints, require_valid_learning_rate

EPOCHS = 400
PLAIN_RATE = 0.1
ADAM_RATE = 0.02

# Prior scales of the head and gate weights. Each L2 penalty is the noise variance divided by the
# squared prior, so noisy series are regularized against overfitting and clean ones barely at all.
HEAD_PRIOR = 3.0
GATE_PRIOR = 0.2


@dataclass
class Adam:
    """Moment estimates for Adam (Kingma and Ba, 2015), with the default hyperparameters."""

    steps: int = 0
    mean: np.ndarray | float = 0.0
    square: np.ndarray | float = 0.0

    def direction(self, gradient: np.ndarray) -> np.ndarray:
        """Update the moments and return the step to subtract, before learning rate scaling."""
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.999 * self.square + 0.001 * gradient * gradient
        rms = np.sqrt(self.square / (1 - 0.999**self.steps))
        return self.mean / (1 - 0.9**self.steps) / (rms + 1e-8)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training a new model.

    Training runs for all ``epochs`` unless ``patience`` enables early stopping: it then ends when
    the relative loss improvement over that many epochs is below ``min_gain``. With ``validate``,
    the loss on the test windows is also recorded after each epoch. It never affects training.
    """

    hidden_units: int = HIDDEN_UNITS
    epochs: int = EPOCHS
    learning_rate: float = ADAM_RATE
    patience: int | None = None
    validate: bool = False
    min_gain: float = 0.01
    seed: int = SEED

    def __post_init__(self):
        require_positive_ints(hidden_units=self.hidden_units, epochs=self.epochs)
        require_valid_learning_rate(self.learning_rate)
        if self.patience is not None:
            require_positive_ints(patience=self.patience)


class FitState:
    """Training state of a new model fitted by variable projection (Golub and Pereyra, 1973).

    The head is linear, so each epoch solves it exactly for the current gates and then updates the
    gates with one Adam step. This takes a few passes over the data, where gradient descent alone
    takes hundreds. ``best`` holds the parameters with the lowest loss so far.
    """

    def __init__(self, settings: TrainingConfig):
        self.settings, self._adam = settings, Adam()
        self.losses, self.valid_losses = [], []
        bound = 1 / math.sqrt(settings.hidden_units + 1)
        size = cell.parameter_count(settings.hidden_units)
        self.parameters = np.random.default_rng(settings.seed).uniform(
            -bound, bound, size
        )
        self.best = self.parameters.copy()
        self._windows = self._noise = 0.0

    @property
    def single_precision(self) -> np.ndarray:
        """The parameters as float32, which makes a pass over the data twice as fast."""
        return self.parameters.astype(np.float32)

    @property
    def finished(self) -> bool:
        patience = self.settings.patience
        losses = self.losses
        if len(losses) >= self.settings.epochs:
            return True
        if patience is None or len(losses) <= patience:
            return False
        return not min(losses) < min(losses[:-patience]) * (1 - self.settings.min_gain)

    def solve_head(self, moments: np.ndarray) -> None:
        """Fit the head by ridge regression on ``head_moments``, and record the epoch's loss."""
        hidden = self.settings.hidden_units
        moments = moments.reshape(hidden + 3, hidden + 3)
        sums, self._windows = moments[hidden], moments[hidden, hidden]
        centred = moments - np.outer(sums, sums) / self._windows
        gram = centred[:hidden, :hidden]
        target_products = centred[:hidden, -2]
        self._noise = self._estimate_noise(
            min(moments[-1, -1], centred[-2, -2]) / self._windows
        )

        # The lower bound keeps the head from fitting float32 rounding noise.
        ridge = max(self._noise / HEAD_PRIOR**2, 1e-13 * self._windows)
        head = np.linalg.solve(gram + ridge * np.eye(hidden), target_products)
        self.parameters[-hidden - 1 : -1] = head
        self.parameters[-1] = (sums[-2] - head @ sums[:hidden]) / self._windows

        squared_error = (
            centred[-2, -2] - 2 * head @ target_products + head @ gram @ head
        )
        self.losses.append(max(float(squared_error) / 2, 0.0))
        if self.losses[-1] <= min(self.losses):
            self.best = self.parameters.copy()

    def record_held_out(self, moments: np.ndarray) -> None:
        """Record the solved model's validation loss from the held-out windows' ``head_moments``."""
        hidden = self.settings.hidden_units
        moments = moments.reshape(hidden + 3, hidden + 3)
        residual_coeffs = np.append(self.parameters[-hidden - 1 :], [-1, 0])
        loss = max(float(residual_coeffs @ moments @ residual_coeffs) / 2, 0.0)
        self.valid_losses.append(loss if moments[hidden, hidden] else None)

    def step_gates(self, gradient_sum: np.ndarray) -> None:
        penalty = self._noise / GATE_PRIOR**2 * self.parameters
        direction = self._adam.direction((gradient_sum + penalty) / self._windows)
        self.parameters -= self.settings.learning_rate * direction

    def _estimate_noise(self, baseline_mse: float) -> float:
        """Estimate the noise variance from the best MSE so far. Small samples overfit easily, so
        ``baseline_mse`` (predicting the last value or mean) counts as one extra window per unit.
        """
        if not self.losses:
            return baseline_mse
        units = self.settings.hidden_units
        return (2 * min(self.losses) + units * baseline_mse) / (self._windows + units)


Batch = tuple[cell.Trace, np.ndarray, np.ndarray]


def iter_forward_batches(
    parameters: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    buffers: cell.Buffers | None = None,
    batch_size: int = cell.BATCH_WINDOWS,
) -> Iterable[Batch]:
    """Run the forward pass on ``batch_size`` windows at a time, yielding ``(trace, x, y)``.

    With ``buffers``, each trace overwrites the previous one.
    """
    for rows in cell.batch_slices(len(y), batch_size):
        yield cell.forward(parameters, x[rows], buffers=buffers), x[rows], y[rows]


def head_moments(parameters: np.ndarray, batches: Iterable[Batch]) -> np.ndarray:
    """Return the flattened Gram matrix of ``[h, 1, y, y - last value]`` over all windows."""
    total = np.zeros((cell.hidden_units(parameters) + 3) ** 2)
    for trace, x, y in batches:
        for rows in cell.batch_slices(len(y)):
            terms = np.vstack(
                [trace.head_inputs[:, rows], y[rows], y[rows] - x[rows, -1]]
            )
            total += (terms @ terms.T).ravel()
    return total


def loss_sums(parameters: np.ndarray, batches: Iterable[Batch]) -> np.ndarray:
    """Return the window count and the total loss."""
    total = np.zeros(2)
    for trace, _, y in batches:
        error = cell.output(parameters, trace) - y
        total += len(y), error @ error / 2
    return total


def gradient_sums(parameters: np.ndarray, batches: Iterable[Batch]) -> np.ndarray:
    """Return ``loss_sums`` followed by the summed gradient."""
    total = np.zeros(2 + len(parameters))
    for trace, _, y in batches:
        error = cell.output(parameters, trace) - y
        total[:2] += len(y), error @ error / 2
        total[2:] += cell.exact_gradient(
            parameters, trace, error.astype(parameters.dtype)
        )
    return total


# Aggregations that read only the head inputs from a trace.
HEAD_ONLY_AGGREGATIONS = head_moments, loss_sums
