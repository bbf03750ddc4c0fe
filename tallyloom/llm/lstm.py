"""A small bidirectional LSTM in NumPy for binary sequence labelling."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tallyloom.llm.batches import sizes_to_offsets

Weights = dict[str, np.ndarray]

_DIRECTIONS = np.arange(2)[:, None]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the embedding layer, the gates of both directions, and the output layer."""

    def random_normal(fan_in: int, *shape: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

    return {
        "embed": random_normal(4 * input_size, input_size, hidden_size),
        "gates": random_normal(2 * hidden_size, 2, 2 * hidden_size, 4 * hidden_size),
        "bias": np.zeros((2, 1, 4 * hidden_size), np.float32),
        "output": random_normal(3 * hidden_size, 3, hidden_size),
    }


def predict_logits(
    weights: Weights, features: np.ndarray, lengths: Sequence[int]
) -> np.ndarray:
    """Return a logit per row of ``features``, which concatenates sequences of the given lengths."""
    return np.einsum(
        "lnw,lw->n", _forward(weights, features, lengths), weights["output"]
    )


def compute_gradients(
    weights: Weights, features: np.ndarray, lengths: Sequence[int], labels: np.ndarray
) -> Weights:
    """Compute mean log loss gradients by backpropagation through time. NaN labels add no loss."""
    cache: list[tuple] = []
    layers = _forward(weights, features, lengths, cache)
    logits = np.einsum("lnw,lw->n", layers, weights["output"])
    d_logits = np.nan_to_num(_sigmoid(logits) - labels) / len(labels)

    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    grads["output"] = np.einsum("lnw,n->lw", layers, d_logits)
    d_layers = d_logits[:, None] * weights["output"][:, None]
    hidden_size = layers.shape[2]
    d_hidden, d_cell = np.zeros((2, 2, len(lengths), hidden_size), layers.dtype)
    for (
        rows,
        inputs,
        (in_gate, forget_gate, out_gate),
        candidate,
        prev_cell,
        cell_tanh,
    ) in reversed(cache):
        active = slice(rows.shape[1])
        d_out = d_hidden[:, active] + d_layers[_DIRECTIONS, rows]
        d_new_cell = d_cell[:, active] + d_out * out_gate * (1 - cell_tanh**2)
        d_gates = np.concatenate(
            [
                d_new_cell * candidate * in_gate * (1 - in_gate),
                d_new_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_out * cell_tanh * out_gate * (1 - out_gate),
                d_new_cell * in_gate * (1 - candidate**2),
            ],
            axis=2,
        )
        grads["gates"] += inputs.mT @ d_gates
        grads["bias"] += d_gates.sum(axis=1, keepdims=True)
        d_inputs = d_gates @ weights["gates"].mT
        d_layers[2, rows[0]] += d_inputs[0, :, :hidden_size]
        d_layers[2, rows[1]] += d_inputs[1, :, :hidden_size]
        d_hidden[:, active], d_cell[:, active] = (
            d_inputs[:, :, hidden_size:],
            d_new_cell * forget_gate,
        )
    grads["embed"] = features.T @ (d_layers[2] * (1 - layers[2] ** 2))
    return grads


def train(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    epochs: int,
    hidden_size: int = 24,
    batch_size: int = 32,
    learning_rate: float = 0.02,
    weight_decay: float = 0.05,
    seed: int = 0,
) -> Weights:
    """Train on one ``(features, labels)`` pair per sequence, using Adam with weight decay."""
    rng = np.random.default_rng(seed)
    weights = init_weights(examples[0][0].shape[1], hidden_size, rng)
    exp_avg = dict.fromkeys(weights, 0.0)
    exp_avg_sq = dict.fromkeys(weights, 0.0)
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    batches = np.array_split(order, -(-len(order) // batch_size))
    for step, batch in enumerate(batches, 1):
        features, labels = zip(*[examples[index] for index in batch])
        lengths = [len(seq_labels) for seq_labels in labels]
        grads = compute_gradients(
            weights, np.concatenate(features), lengths, np.concatenate(labels)
        )
        step_size = learning_rate * (1 - (step - 1) / len(batches))
        for name, gradient in grads.items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
            exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient**2
            denom = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-4
            weights[name] -= step_size * (
                exp_avg[name] / (1 - 0.9**step) / denom + weight_decay * weights[name]
            )
    return weights


def _forward(
    weights: Weights,
    features: np.ndarray,
    lengths: Sequence[int],
    cache: list | None = None,
) -> np.ndarray:
    """Return each row's forward hidden state, backward hidden state and embedding.

    If given, ``cache`` collects the per-step activations needed for backpropagation. Sequences are
    processed together, sorted by descending length, so the active ones always form a prefix.
    """
    hidden_size = weights["embed"].shape[1]
    layers = np.zeros((3, len(features), hidden_size), weights["embed"].dtype)
    layers[2] = np.tanh(features @ weights["embed"])
    offsets = sizes_to_offsets(lengths)
    order = np.argsort(lengths)[::-1]
    first = offsets[order]
    last = offsets[order + 1] - 1
    hidden = cell = np.zeros((2, len(lengths), hidden_size), layers.dtype)
    for step in range(max(lengths, default=0)):
        active = slice(np.count_nonzero(first + step <= last))
        rows = np.stack([first[active] + step, last[active] - step])
        inputs = np.concatenate([layers[2, rows], hidden[:, active]], axis=2)
        gate_logits = inputs @ weights["gates"] + weights["bias"]
        gate_logits = gate_logits.reshape(2, -1, 4, hidden_size).transpose(2, 0, 1, 3)
        gates = _sigmoid(gate_logits[:3])
        candidate = np.tanh(gate_logits[3])
        prev_cell = cell[:, active]
        cell = gates[1] * prev_cell + gates[0] * candidate
        cell_tanh = np.tanh(cell)
        layers[_DIRECTIONS, rows] = hidden = gates[2] * cell_tanh
        if cache is not None:
            cache.append((rows, inputs, gates, candidate, prev_cell, cell_tanh))
    return layers


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
