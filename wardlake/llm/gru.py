"""A bidirectional GRU with attention pooling that gives each window of word vectors one logit, in NumPy.

Inputs have the shape (steps, windows, features) and masks (steps, windows). Inside, windows are the last axis, so
that every elementwise operation runs over long contiguous rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(features: int, hidden: int, random: np.random.Generator) -> Weights:
    """Random matrices scaled by their inputs, and zero biases.

    The recurrent ones have a layer for each direction, with the gates stacked as update, reset, candidate.
    """
    shapes = {
        "attention": (hidden, 2 * hidden),
        "context": (hidden,),
        "output": (2 * hidden,),
        "from_input": (2, 3 * hidden, features),
        "from_state": (2, 3 * hidden, hidden),
    }
    weights = {
        name: random.normal(0, shape[-1] ** -0.5, shape)
        for name, shape in shapes.items()
    }
    weights |= {"output_bias": np.zeros(1), "gate_bias": np.zeros((2, 3 * hidden, 1))}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _facing(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Two sequences side by side on a new second axis, the second of them reversed."""
    return np.stack([forward, backward[::-1]], axis=1)


def _gates(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, before: np.ndarray
) -> tuple[np.ndarray, ...]:
    """The update gate, reset gate, recalled state and candidate state of one step, or of many at once."""
    hidden = before.shape[-2]
    driven = weights["from_input"] @ inputs.mT + weights["gate_bias"]
    recalled = weights["from_state"] @ before
    opened = sigmoid(driven[..., :-hidden, :] + recalled[..., :-hidden, :])
    update = opened[..., :hidden, :] * mask
    reset = opened[..., hidden:, :]
    recalled = recalled[..., -hidden:, :]
    return update, reset, recalled, np.tanh(driven[..., -hidden:, :] + reset * recalled)


def _recur(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """The states of both directions, which step together, and a function that takes their gradient back.

    A masked step keeps the state.
    """
    steps, windows = mask.shape
    hidden = weights["from_state"].shape[-1]
    inputs, mask = _facing(inputs, inputs), _facing(mask, mask)[:, :, None].astype(
        inputs.dtype
    )
    states = np.zeros((steps + 1, 2, hidden, windows), inputs.dtype)
    for step in range(steps):
        update, _, _, candidate = _gates(
            weights, inputs[step], mask[step], states[step]
        )
        states[step + 1] = states[step] + update * (candidate - states[step])

    def back(d_outputs: np.ndarray) -> tuple[Weights, np.ndarray]:
        # The states are known by now, so only the chain from one to the next has to be followed step by step.
        update, reset, recalled, candidate = _gates(weights, inputs, mask, states[:-1])
        kept = 1 - update
        by_candidate = update * (1 - candidate**2)
        by_gates = [
            (candidate - states[:-1]) * update * kept,
            by_candidate * recalled * reset * (1 - reset),
        ]
        d_recalled = np.stack([*by_gates, by_candidate * reset], axis=2)
        d_states = _facing(*np.split(d_outputs, 2, axis=1))
        d_later = 0
        for step in reversed(range(steps)):
            d_states[step] += d_later
            d_recalled[step] *= d_states[step, :, None]
            d_later = d_states[step] * kept[step] + weights[
                "from_state"
            ].mT @ d_recalled[step].reshape(2, -1, windows)
        d_recalled = d_recalled.reshape(steps, 2, -1, windows)
        d_driven = np.concatenate(
            [d_recalled[:, :, :-hidden], by_candidate * d_states], axis=2
        )
        gradients = {
            "from_input": (d_driven @ inputs).sum(axis=0),
            "from_state": (d_recalled @ states[:-1].mT).sum(axis=0),
            "gate_bias": d_driven.sum(axis=0).sum(axis=-1, keepdims=True),
        }
        d_inputs = d_driven.mT @ weights["from_input"]
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    return np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1), back


def run_network(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Each window's logit, and a function from the logits' gradient to those of the weights and the inputs.

    Every window needs one unmasked step at least.
    """
    states, back_through_time = _recur(weights, inputs, mask)
    keys = np.tanh(weights["attention"] @ states)
    relevance = np.where(mask, weights["context"] @ keys, -np.inf)
    attention = np.exp(relevance - relevance.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tw,thw->hw", attention, states)

    def back(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_pooled = weights["output"][:, None] * d_logits
        d_attention = np.einsum("hw,thw->tw", d_pooled, states)
        d_relevance = attention * (d_attention - (attention * d_attention).sum(axis=0))
        d_keys = weights["context"][:, None] * d_relevance[:, None] * (1 - keys**2)
        gradients = {
            "output": pooled @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
            "context": np.einsum("tw,tkw->k", d_relevance, keys),
            "attention": (d_keys @ states.mT).sum(axis=0),
        }
        d_states = attention[:, None] * d_pooled + weights["attention"].T @ d_keys
        recurrent, d_inputs = back_through_time(d_states)
        return gradients | recurrent, d_inputs

    return weights["output"] @ pooled + weights["output_bias"], back


class Adam:
    """The Adam optimizer, which changes the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: (np.zeros_like(each), np.zeros_like(each))
            for name, each in weights.items()
        }

    def step(self, gradients: Weights, rate: float) -> None:
        self._steps += 1
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            mean, square = self._moments[name]
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            self._weights[name] -= rate * mean / (np.sqrt(square) + 1e-4)
