"""Minimal, unbatched reference LSTM used to verify the library's forecaster."""

import numpy as np


def random_model(hidden_size, seed):
    shapes = {f"w_{gate}": (hidden_size, hidden_size + 1) for gate in "figo"}
    shapes |= {f"b_{gate}": (hidden_size, 1) for gate in "figo"} | {
        "w_y": (1, hidden_size),
        "b_y": (1, 1),
    }
    rng = np.random.default_rng(seed)
    return {name: rng.uniform(-0.8, 0.8, shape) for name, shape in shapes.items()}


def to_rows(model, *key):
    entries = (
        (name, *idx, value)
        for name in model
        for idx, value in np.ndenumerate(model[name])
    )
    return [(*key, name, i, j, float(value)) for name, i, j, value in entries]


def from_rows(rows):
    model = random_model(sum(row[0] == "w_y" for row in rows), 0)
    assert len(rows) == len(to_rows(model))
    for name, i, j, value in rows:
        model[name][i, j] = value
    return model


def sigmoid(value):
    return 1 / (1 + np.exp(-value))


def compute_states(model, x):
    """Return the gates and states per time step. Entry 0 is all zeros, since ``x[0]`` is skipped."""
    states = [dict.fromkeys("figoch", np.zeros(model["w_y"].size))]
    for value in x[1:]:
        z = np.append(states[-1]["h"], value)
        preactivations = {
            gate: model[f"w_{gate}"] @ z + model[f"b_{gate}"][:, 0] for gate in "figo"
        }
        state = {
            gate: (np.tanh if gate == "g" else sigmoid)(preactivations[gate])
            for gate in "figo"
        }
        state["c"] = state["f"] * states[-1]["c"] + state["i"] * state["g"]
        states.append(state | {"h": state["o"] * np.tanh(state["c"])})
    return states


def forecast(model, x):
    return (model["w_y"] @ compute_states(model, x)[-1]["h"] + model["b_y"]).item()


def gradient(model, windows):
    """Compute the mean loss gradient by complex-step differentiation, without backpropagation."""
    grads = {name: np.zeros(tensor.shape) for name, tensor in model.items()}
    for name, i, j, _ in to_rows(model):
        perturbed_model = model | {name: model[name].astype(complex)}
        perturbed_model[name][i, j] += 1e-30j
        loss = sum((forecast(perturbed_model, x) - y) ** 2 / 2 for x, y in windows)
        grads[name][i, j] = loss.imag / 1e-30 / max(len(windows), 1)
    return grads


def apply_gradient_step(model, direction, learning_rate):
    return {name: model[name] - learning_rate * direction[name] for name in model}


def legacy_direction(model, x, y):
    """Compute the legacy update direction, with the accumulated cell error as an explicit sum."""
    states = compute_states(model, x)
    seq_len = len(x)
    error = forecast(model, x) - y
    hidden_errors = [(seq_len - t) * error * model["w_y"][0] for t in range(seq_len)]
    direction = {name: np.zeros(tensor.shape) for name, tensor in model.items()}
    for t, state in enumerate(states):
        cell_error = sum(
            hidden_errors[u] * states[u]["o"] * (1 - states[u]["c"] ** 2)
            for u in range(t, seq_len)
        )
        sigmoid_grads = {
            name: sigmoid(state[name]) * sigmoid(-state[name]) for name in "fih"
        }
        gate_deltas = {
            "f": cell_error * sigmoid_grads["f"] * states[t - 1]["c"],
            "i": cell_error * sigmoid_grads["i"] * state["g"],
            "g": cell_error,
            "o": hidden_errors[t] * sigmoid_grads["h"] * np.tanh(state["c"]),
        }
        for gate, delta in gate_deltas.items():
            direction[f"w_{gate}"] += (
                np.outer(delta, [*states[t - 1]["h"], x[t]]) / seq_len
            )
            direction[f"b_{gate}"] += delta[:, None] / seq_len
    return direction | {
        "w_y": error * states[-1]["h"][None],
        "b_y": np.array([[error]]),
    }


def loss(model, windows):
    return sum((forecast(model, x) - y) ** 2 / 2 for x, y in windows)


def rmse(model, windows):
    return (2 * loss(model, windows) / len(windows)) ** 0.5


def online_forecasts(initial_model, windows):
    """Forecast each row of the windows table, then update its series' model if it is labelled."""
    state_by_series, rows = {}, []
    for window_id, series_id, _, _, x, y in windows:
        model, n_updates = state_by_series.get(series_id, (initial_model, 0))
        rows.append((window_id, series_id, n_updates, forecast(model, x)))
        if y is not None and np.isfinite(y):
            state_by_series[series_id] = (
                apply_gradient_step(model, gradient(model, [(x, y)]), 0.1),
                n_updates + 1,
            )
    return rows
