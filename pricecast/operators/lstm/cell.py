"""LSTM forward and backward passes over one batch of windows, run inside a Spark task.

The model is the forget-gate LSTM of Gers, Schmidhuber and Cummins (2000) with one input and a
linear head. Its parameters are stored as one flat vector: a ``4H x (H+2)`` matrix whose rows are
the forget, input, candidate and output gates and whose columns act on ``[h, x, 1]``, followed by
the ``H+1`` head weights, which act on ``[h, 1]``.

Windows are arrays of shape ``(windows, length)``. Parameters and windows may both have a leading
axis to vectorize over multiple models.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable
from itertools import cycle, pairwise
from typing import NamedTuple

import numpy as np

# Windows per matrix product; small enough for a batch's states to stay in the CPU cache.
BATCH_WINDOWS = 512
CACHE_LINE_BYTES = 64
TANH_VIA_EXP_THRESHOLD = 512


class Buffers:
    """A buffer pool shared across batches. A trace is valid only until its buffers are reused.

    Newly allocated batch-sized arrays incur page faults that take longer than the computation
    itself.
    """

    def __init__(self):
        self._memory: dict[str, np.ndarray] = {}
        self._views: dict[tuple, tuple] = {}

    def views(self, make_views: Callable[..., tuple], *sizes: Hashable) -> tuple:
        """Return ``make_views(self, *sizes)``, cached until the next buffer allocation."""
        if (make_views, sizes) not in self._views:
            self._views[make_views, sizes] = make_views(self, *sizes)
        return self._views[make_views, sizes]

    def plain(self, name: str, shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
        """Return an uninitialized, contiguous array backed by the named buffer."""
        size = math.prod(shape) * dtype.itemsize
        if name not in self._memory or len(self._memory[name]) < size:
            memory = np.empty(size + CACHE_LINE_BYTES, np.uint8)
            self._memory[name] = memory[-memory.ctypes.data % CACHE_LINE_BYTES :]
            self._views.clear()
        return np.ndarray(shape, dtype, self._memory[name])

    def array(self, name: str, shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
        """Return an uninitialized array. Rows longer than a cache line are zero-padded to whole
        lines, because SIMD instructions run at half speed on unaligned rows. With one window per
        model, the model axis is contiguous instead."""
        *leading_dims, width = shape
        if width == 1 and len(leading_dims) > 1:
            *outer_dims, num_models, num_units = leading_dims
            return self.plain(name, (*outer_dims, num_units, num_models), dtype).mT[
                ..., None
            ]
        array = self.plain(name, (*leading_dims, _padded_width(width, dtype)), dtype)
        array[..., width:] = 0
        return array


class Step(NamedTuple):
    """Padded views of one time step's inputs and outputs, indexed ``[..., unit, window]``."""

    inputs: np.ndarray
    gates: np.ndarray
    f_and_i: np.ndarray
    f: np.ndarray
    i: np.ndarray
    g: np.ndarray
    o: np.ndarray
    cell_before: np.ndarray
    cell: np.ndarray
    tanh_cell: np.ndarray
    h: np.ndarray


class Trace(NamedTuple):
    """States of a forward pass, indexed ``[step, ..., unit, window]``.

    ``inputs[t]`` is ``[h, x, 1]`` and ``cells[t]`` is the cell state before step ``t``; both have
    an extra entry for the final state. ``gates[t]`` stacks the four gate activations. ``oldest`` is
    the first value of each window, even if it was skipped. ``padded`` holds the inputs, gates and
    cells as laid out in ``buffers``, followed by the tanh of the cell state after each step.
    ``steps`` holds per-step views of the same memory.
    """

    inputs: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    oldest: np.ndarray
    padded: tuple[np.ndarray, ...]
    steps: list[Step]
    buffers: Buffers

    @property
    def hidden(self) -> np.ndarray:
        return self.inputs[..., :-2, :]

    @property
    def head_inputs(self) -> np.ndarray:
        """``[h, 1]`` after the last step."""
        return self.inputs[-1, ..., :-1, :]


def parameter_count(hidden):
    """Return the parameter count for ``hidden`` units, given as a number or a Column."""
    return 4 * hidden * (hidden + 2) + hidden + 1


def hidden_units(parameters: np.ndarray) -> int:
    """Infer the number of hidden units by inverting ``parameter_count``."""
    return (math.isqrt(65 + 16 * parameters.shape[-1]) - 9) // 8


def gates_and_head(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return views of the gate weight matrix and of the head weights as a column vector."""
    hidden = hidden_units(parameters)
    gates = parameters[..., : -hidden - 1].reshape(
        *parameters.shape[:-1], 4 * hidden, hidden + 2
    )
    return gates, parameters[..., -hidden - 1 :, None]


def by_gate(stacked: np.ndarray) -> list[np.ndarray]:
    """Split stacked rows into views of the forget, input, candidate and output gates."""
    hidden = stacked.shape[-2] // 4
    return [stacked[..., gate * hidden : (gate + 1) * hidden, :] for gate in range(4)]


def batch_slices(count: int, size: int = BATCH_WINDOWS) -> list[slice]:
    return [slice(start, min(start + size, count)) for start in range(0, count, size)]


def trace_bytes(parameters: np.ndarray, length: int) -> int:
    """Estimate the trace size in bytes for one window of ``length`` values."""
    return length * (7 * hidden_units(parameters) + 2) * parameters.itemsize


def forward(
    parameters: np.ndarray,
    x: np.ndarray,
    skip_first: bool = True,
    buffers: Buffers | None = None,
    keep_steps: bool = True,
) -> Trace:
    """Run the forward pass from a zero state. ``skip_first`` skips each window's oldest value.

    With ``keep_steps=False``, each step overwrites the previous step's gates and cell state. This
    keeps them in the CPU cache and is sufficient for inference, but not for backpropagation.
    """
    weights, _ = gates_and_head(parameters)
    hidden = hidden_units(parameters)
    dtype = parameters.dtype
    buffers = buffers or Buffers()
    values = x.transpose(-1, *range(x.ndim - 1))[int(skip_first) :]
    num_steps, *model_dims, num_windows = values.shape

    shape = *model_dims, hidden, _padded_width(num_windows, dtype)
    padded, steps, scale = buffers.views(
        _forward_views, num_steps, shape, dtype, keep_steps
    )
    inputs, gates, cells, _ = padded
    unpadded = (states[..., :num_windows] for states in padded[:3])
    trace = Trace(*unpadded, x[..., 0], padded, steps, buffers)
    inputs[0, ..., :hidden, :] = cells[0] = gates[..., num_windows:] = 0
    inputs[..., hidden:, :] = 1
    trace.inputs[:-1, ..., hidden, :] = values

    weights = np.multiply(weights, scale, buffers.plain("matrix", weights.shape, dtype))
    half = np.array(0.5, dtype)
    batches = batch_slices(num_windows)
    for z, activations, f_and_i, f, i, g, o, prev_cell, cell, tanh_cell, h in steps:
        for batch in batches:
            np.matmul(weights, z[..., batch], activations[..., batch])
        _tanh(activations, activations)
        for sigmoid in f_and_i, o:
            sigmoid *= half
            sigmoid += half
        np.multiply(f, prev_cell, cell)
        cell += np.multiply(i, g, h)
        np.multiply(o, _tanh(cell, tanh_cell), h)
    return trace


def output(parameters: np.ndarray, trace: Trace) -> np.ndarray:
    """Apply the linear head to return the forecast for each window of a trace."""
    return (gates_and_head(parameters)[1] * trace.head_inputs).sum(axis=-2)


def predict(
    parameters: np.ndarray, x: np.ndarray, skip_first: bool = True
) -> np.ndarray:
    """Run batched inference with a single model over any number of windows."""
    forecasts = np.empty(len(x))
    for batch in batch_slices(len(x)):
        forecasts[batch] = output(parameters, forward(parameters, x[batch], skip_first))
    return forecasts


def exact_gradient(
    parameters: np.ndarray, trace: Trace, error: np.ndarray
) -> np.ndarray:
    """Compute the gradient of ``sum(error^2) / 2`` by backpropagation through time.

    ``error`` is ``forecast - y``.
    """
    weights, head = gates_and_head(parameters)
    recurrent_weights = weights[..., :-2].mT
    num_windows = error.shape[-1]
    cells = trace.padded[2]
    views = trace.buffers.views(_backward_views, cells.shape[1:], cells.dtype)
    delta, d_f_and_i, d_f, d_i, d_g, d_o, d_hidden, d_cell, scratch_pair, scratch = (
        views
    )
    d_gates = delta[..., :num_windows]
    d_hidden_unpadded = d_hidden[..., :num_windows]
    np.multiply(head[..., :-1, :], error[..., None, :], d_hidden_unpadded)
    d_cell[...] = d_hidden[..., num_windows:] = 0
    # Each step stores its partial gradient or, for a single window, the smaller gate deltas.
    batches = batch_slices(num_windows)
    shape = (d_gates if num_windows == 1 else weights.mT).shape
    partial_grads = np.empty((len(trace.gates), len(batches), *shape), cells.dtype)

    # Process one step at a time, in place, so that the operands stay in the CPU cache.
    for step in reversed(range(len(trace.steps))):
        z, _, f_and_i, f, i, g, o, prev_cell, _, tanh_cell, h = trace.steps[step]
        np.multiply(d_hidden, h, d_o)
        d_hidden *= o
        d_hidden -= np.multiply(d_o, tanh_cell, scratch)
        d_cell += d_hidden
        d_o -= np.multiply(d_o, o, scratch)
        np.multiply(d_cell, i, d_g)
        np.multiply(d_g, g, d_i)
        d_g -= np.multiply(d_i, g, scratch)
        d_cell *= f
        np.multiply(d_cell, prev_cell, d_f)
        d_f_and_i -= np.multiply(d_f_and_i, f_and_i, scratch_pair)
        for batch, batch_grad in zip(batches, partial_grads[step]):
            if step:
                np.matmul(
                    recurrent_weights,
                    d_gates[..., batch],
                    d_hidden_unpadded[..., batch],
                )
            if num_windows == 1:
                batch_grad[...] = d_gates
            else:
                np.matmul(z[..., batch], d_gates[..., batch].mT, batch_grad)
    if num_windows == 1:
        return _parameter_gradients(
            partial_grads[:, 0], trace.inputs[:-1], trace, error
        )
    grads_by_batch = zip(batches, partial_grads.sum(axis=0).mT)
    return sum(
        _append_head_gradient(grad, trace, error, batch).astype(float)
        for batch, grad in grads_by_batch
    )


def legacy_gradient(
    parameters: np.ndarray, trace: Trace, error: np.ndarray
) -> np.ndarray:
    """Compute the legacy rule's update direction, for models that need backward compatibility.

    This is not the true gradient of the loss; only the head component is exact. The output error
    is injected at every step instead of propagating through the recurrent weights, the cell error
    accumulates without the forget gate, the sigmoid derivative is evaluated on already activated
    values, and the gate component is averaged over the window. The skipped oldest value counts as
    an extra step, with zero states and the final state as its predecessor. Requires a forward pass
    with ``skip_first``.
    """

    def get_buffer(name: str, *shape: int) -> np.ndarray:
        return trace.buffers.array(name, shape, parameters.dtype)[..., : shape[-1]]

    def sigmoid_derivative(value: np.ndarray, out: np.ndarray) -> np.ndarray:
        np.square(np.add(np.exp(value, out), 1, scratch), scratch)
        return np.divide(out, scratch, out)

    f, i, g, o = by_gate(trace.gates)
    cells, length = trace.cells[1:], len(trace.cells)
    d_hidden, d_cell, scratch = get_buffer("errors", 3, *cells.shape)
    head = gates_and_head(parameters)[1][..., :-1, :]
    d_output = np.multiply(head, error[..., None, :] / length, scratch[0])
    np.multiply.outer(np.arange(length - 1.0, 0, -1), d_output, out=d_hidden)
    np.subtract(1, np.square(cells, d_cell), d_cell)
    d_cell *= o
    d_cell *= d_hidden
    for d_next, d_current in pairwise(d_cell[::-1]):
        d_current += d_next

    deltas = get_buffer("deltas", length, *trace.gates.shape[1:])
    delta_f, delta_i, delta_g, delta_o = by_gate(deltas)
    for delta, value, upstream_grad, factor in (
        (delta_f[:-1], f, d_cell, trace.cells[:-1]),
        (delta_i[:-1], i, d_cell, g),
        (
            delta_o[:-1],
            trace.hidden[1:],
            d_hidden,
            trace.padded[3][..., : error.shape[-1]],
        ),
    ):
        np.multiply(sigmoid_derivative(value, delta), upstream_grad, delta)
        delta *= factor
    delta_g[:-1] = d_cell

    # The extra step goes last, where the trace already holds the final state.
    delta_f[-1], delta_g[-1] = d_cell[0] * cells[-1] / 4, d_cell[0]
    delta_i[-1] = delta_o[-1] = 0
    inputs = trace.inputs.copy()
    inputs[-1, ..., -2, :] = trace.oldest
    return _parameter_gradients(deltas, inputs, trace, error)


def _padded_width(width: int, dtype: np.dtype) -> int:
    items_per_line = CACHE_LINE_BYTES // dtype.itemsize
    return width + -width % items_per_line if width > items_per_line else width


def _forward_views(
    buffers: Buffers,
    count: int,
    shape: tuple[int, ...],
    dtype: np.dtype,
    keep_steps: bool,
) -> tuple[tuple[np.ndarray, ...], list[Step], np.ndarray]:
    """Return a trace's ``padded`` and ``steps`` for a cell shape, plus the gate weight scales."""
    (*model_dims, hidden, width), stored_steps = shape, count if keep_steps else 1
    inputs = buffers.array("inputs", (count + 1, *model_dims, hidden + 2, width), dtype)
    gates = buffers.array(
        "gates", (stored_steps, *model_dims, 4 * hidden, width), dtype
    )
    cells = buffers.array("cells", (stored_steps + keep_steps, *shape), dtype)
    tanh_cells = buffers.array("squashed", (stored_steps, *shape), dtype)
    gate_views = gates, gates[..., : 2 * hidden, :], *by_gate(gates)
    step_views = list(zip(*gate_views, cells, cells[int(keep_steps) :], tanh_cells))
    outputs = inputs[1:, ..., :hidden, :]
    steps = [
        Step(z, *views, h) for z, views, h in zip(inputs, cycle(step_views), outputs)
    ]
    # sigmoid(a) = tanh(a / 2) / 2 + 1 / 2, so one tanh activates all gates and cannot overflow.
    scale = np.array([0.5, 0.5, 1, 0.5], dtype).repeat(hidden * (hidden + 2))
    return (inputs, gates, cells, tanh_cells), steps, scale.reshape(4 * hidden, -1)


def _backward_views(
    buffers: Buffers, shape: tuple[int, ...], dtype: np.dtype
) -> tuple[np.ndarray, ...]:
    """Return buffers for one step's gate, hidden state and cell gradients, plus scratch space."""
    *model_dims, hidden, width = shape
    delta = buffers.array("delta", (*model_dims, 4 * hidden, width), dtype)
    terms = buffers.array("terms", delta.shape, dtype)
    d_hidden, d_cell, scratch, _ = by_gate(terms)
    delta_views = delta, delta[..., : 2 * hidden, :], *by_gate(delta)
    return *delta_views, d_hidden, d_cell, terms[..., 2 * hidden :, :], scratch


def _tanh(values: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute tanh, via the faster exp for large float64 arrays. float32 would lose precision."""
    if values.dtype != np.float64 or values.size < TANH_VIA_EXP_THRESHOLD:
        return np.tanh(values, out)
    with np.errstate(over="ignore"):
        np.exp(np.multiply(values, -2.0, out), out)
    return np.subtract(np.divide(2.0, np.add(out, 1.0, out), out), 1.0, out)


def _parameter_gradients(
    deltas: np.ndarray, inputs: np.ndarray, trace: Trace, error: np.ndarray
) -> np.ndarray:
    """Sum gate deltas times gate inputs over steps and windows, and append the head gradient."""
    if error.shape[-1] == 1:
        # With one window per model, only the step axis is long enough to contract over.
        deltas = deltas.swapaxes(0, -1)
        inputs = inputs.swapaxes(0, -1)
        if error.ndim > 1:
            return _append_head_gradient(
                _per_model_matmul(deltas[0].mT, inputs[0].mT, trace.buffers),
                trace,
                error,
            )
    return _append_head_gradient((inputs @ deltas.mT).sum(axis=0).mT, trace, error)


def _per_model_matmul(
    deltas: np.ndarray, inputs: np.ndarray, buffers: Buffers
) -> np.ndarray:
    """Compute ``deltas.mT @ inputs`` after copying each model's values into contiguous memory."""
    left = buffers.plain("deltas by model", deltas.shape, deltas.dtype)
    right = buffers.plain("inputs by model", inputs.shape, inputs.dtype)
    left[...], right[...] = deltas, inputs
    shape = *left.mT.shape[:-1], right.shape[-1]
    return np.matmul(left.mT, right, buffers.plain("matrix", shape, left.dtype))


def _append_head_gradient(
    gate_grad: np.ndarray, trace: Trace, error: np.ndarray, batch: slice = slice(None)
) -> np.ndarray:
    """Flatten the gate gradient and append the head gradient, matching the parameter layout."""
    head_grad = (trace.head_inputs[..., batch] * error[..., None, batch]).sum(axis=-1)
    return np.concatenate(
        [gate_grad.reshape(*head_grad.shape[:-1], -1), head_grad], axis=-1
    )
