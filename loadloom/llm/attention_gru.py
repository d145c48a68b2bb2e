"""A NumPy bidirectional GRU (Cho et al., 2014) with attention pooling and backpropagation.

Arrays are time-major with the window (batch) axis last and both directions stacked, so each time
step processes all windows in a few operations on contiguous memory.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

_ATTENTION_MASK_VALUE = -1e9


class StepActivations(NamedTuple):
    """Activations of one time step, cached for the backward pass.

    ``proposal`` is the candidate state and ``recalled`` is its recurrent term before gating.
    """

    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. Inputs must include a constant feature to act as the gate bias."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * n_hidden, n_inputs),
        "recurrent": sample_normal(2, 3 * n_hidden, n_hidden) / 2,
        "attention": sample_normal(2 * n_hidden),
        "output": sample_normal(2 * n_hidden),
        "bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """A forward pass over ``inputs`` of shape (step, window, feature), with one logit per window.

    Attention ignores steps where ``attention_mask`` is false. Set ``learning`` to cache the
    activations that ``gradients`` needs.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        attention_mask: np.ndarray,
        learning: bool = False,
    ) -> None:
        self._weights, self._steps = weights, []
        n_steps, n_windows, _ = inputs.shape
        n_hidden = weights["recurrent"].shape[-1]
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._states = np.zeros((n_steps + 1, 2, n_hidden, n_windows), inputs.dtype)
        for step_input, state, next_state in zip(
            self._inputs, self._states, self._states[1:]
        ):
            input_proj = weights["input"] @ step_input.mT
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, n_hidden:] + hidden_proj[:, n_hidden:])
            reset = gates[:, :n_hidden]
            update = gates[:, n_hidden:]
            hidden_proj = hidden_proj[:, :n_hidden]
            candidate = np.tanh(input_proj[:, :n_hidden] + reset * hidden_proj)
            np.add(state, update * (candidate - state), out=next_state)
            if learning:
                self._steps.append(
                    StepActivations(reset, update, hidden_proj, candidate)
                )

        self._contexts = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        scores = np.where(
            attention_mask, weights["attention"] @ self._contexts, _ATTENTION_MASK_VALUE
        )
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._opinions = weights["output"] @ self._contexts
        self.logits = (self._attention * self._opinions).sum(axis=0) + weights["bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the loss gradients for the weights and inputs."""
        weights = self._weights
        d_step_logits = self._attention * d_logits
        d_scores = d_step_logits * (self._opinions + weights["bias"] - self.logits)
        d_context = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_forward, d_backward = np.split(d_context, 2, axis=1)
        d_outputs = np.stack([d_forward, d_backward[::-1]], axis=1)

        d_state, d_input_proj, d_hidden_proj = 0, [], []
        for step, (reset, update, hidden_proj, candidate) in reversed(
            list(enumerate(self._steps))
        ):
            d_state = d_state + d_outputs[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_update = (
                d_state * (candidate - self._states[step]) * update * (1 - update)
            )
            d_input_proj.append(
                np.concatenate([d_candidate, d_reset, d_update], axis=1)
            )
            d_hidden_proj.append(
                np.concatenate([d_candidate * reset, d_reset, d_update], axis=1)
            )
            d_state = (
                d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj[-1]
            )

        d_input_proj = np.array(d_input_proj[::-1])
        d_hidden_proj = np.array(d_hidden_proj[::-1])
        d_inputs = d_input_proj.mT @ weights["input"]
        d_weights = {
            "input": (d_input_proj @ self._inputs).sum(axis=0),
            "recurrent": (d_hidden_proj @ self._states[:-1].mT).sum(axis=0),
            "attention": np.einsum("tcw,tw->c", self._contexts, d_scores),
            "output": np.einsum("tcw,tw->c", self._contexts, d_step_logits),
            "bias": d_logits.sum(keepdims=True),
        }
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._n_steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one update using bias-corrected first and second moment estimates."""
        self._n_steps += 1
        learning_rate *= (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5
