"""Forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (steps, sequences, features). Internally the batch axis comes last so that each gate is a contiguous
block, and both directions are computed in a single matrix multiplication.
"""

from __future__ import annotations

import numpy as np

from tickwarden.llm.training import Weights, random_weights, sigmoid


def init_network_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int
) -> Weights:
    return {
        "input": random_weights(rng, 2, 3 * hidden_size, input_size),
        "recurrent": random_weights(rng, 2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "key": random_weights(rng, hidden_size, 2 * hidden_size),
        "query": random_weights(rng, hidden_size),
        "output": random_weights(rng, 2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """Forward pass of the network. ``mask`` marks non-padding steps; each sequence must have at least one."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        *,
        learning: bool = False,
    ):
        n_steps, batch_size, _ = inputs.shape
        hidden_size = weights["recurrent"].shape[-1]
        self._weights, self._history = weights, []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._states = np.empty((n_steps, 2 * hidden_size, batch_size), inputs.dtype)
        state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
        for step in range(n_steps):
            input_proj = weights["input"] @ self._inputs[step].mT + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:])
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, :hidden_size] + reset * hidden_proj[:, :hidden_size]
            )
            if learning:
                self._history.append(
                    (state, update, reset, candidate, hidden_proj[:, :hidden_size])
                )
            state = candidate + update * (state - candidate)
            self._states[step, :hidden_size], self._states[-1 - step, hidden_size:] = (
                state
            )

        self._keys = np.tanh(weights["key"] @ self._states)
        scores = np.where(mask, weights["query"] @ self._keys, -np.inf)
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self._pooled = np.einsum("ts,ths->hs", self.attention, self._states)
        self.logits = weights["output"] @ self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the weight and input gradients."""
        weights = self._weights
        hidden_size = self._weights["recurrent"].shape[-1]
        grads, d_states = self._pooling_gradients(d_logits)
        grads |= {
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "gate_bias")
        }
        d_inputs, d_state = np.empty_like(self._inputs), 0
        for step, (prev_state, update, reset, candidate, hidden_proj) in reversed(
            list(enumerate(self._history))
        ):
            d_state = d_state + np.stack(
                [d_states[step, :hidden_size], d_states[-1 - step, hidden_size:]]
            )
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj = np.concatenate([d_candidate, d_update, d_reset], axis=1)
            d_hidden_proj = np.concatenate(
                [d_candidate * reset, d_update, d_reset], axis=1
            )
            grads["input"] += d_input_proj @ self._inputs[step]
            grads["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
            grads["recurrent"] += d_hidden_proj @ prev_state.mT
            d_inputs[step] = d_input_proj.mT @ weights["input"]
            d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj
        return grads, d_inputs[:, 0] + d_inputs[::-1, 1]

    def _pooling_gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_pooled = np.outer(self._weights["output"], d_logits)
        d_attention = np.einsum("hs,ths->ts", d_pooled, self._states)
        d_scores = self.attention * (
            d_attention - (self.attention * d_attention).sum(axis=0)
        )
        d_keys = (
            self._weights["query"][:, None] * d_scores[:, None] * (1 - self._keys**2)
        )
        grads = {
            "output": self._pooled @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
            "query": np.einsum("ts,ths->h", d_scores, self._keys),
            "key": (d_keys @ self._states.mT).sum(axis=0),
        }
        return (
            grads,
            self.attention[:, None] * d_pooled + self._weights["key"].T @ d_keys,
        )
