"""A bidirectional GRU with attention pooling (Cho et al., 2014; Yang et al., 2016).

The network maps each window of words to a scalar. Each column of the ``token_ids`` matrix is one window,
and its entries index rows of the word embedding table ``inputs``. Short windows are padded with -1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

Parameters = dict[str, np.ndarray]

_UPDATE, _RESET, _PROPOSAL = range(3)
# Inference batch size, chosen so that the hidden states fit in the CPU cache.
_WINDOWS_PER_STEP = 1024


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialize the weights for each direction and gate, and each direction's attention and value heads."""
    shapes = {
        "input": (2, 3, input_size, hidden_size),
        "recurrent": (2, 3, hidden_size, hidden_size),
        "heads": (2, hidden_size, 2),
    }
    return {
        name: rng.normal(0, 0.5 / shape[-2] ** 0.5, shape).astype("f")
        for name, shape in shapes.items()
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def predict_windows(
    parameters: Parameters, inputs: np.ndarray, token_ids: np.ndarray
) -> np.ndarray:
    """Run a batched forward pass and return the output for each window."""
    projected = _project_inputs(parameters, inputs)
    outputs = [np.zeros(0, inputs.dtype)]
    for start in range(0, token_ids.shape[1], _WINDOWS_PER_STEP):
        batch = token_ids[:, start : start + _WINDOWS_PER_STEP]
        heads = np.zeros((*batch.shape, 2), inputs.dtype)
        for direction, t, state, _ in _iter_recurrent_steps(
            parameters, projected, batch
        ):
            heads[t] += state @ parameters["heads"][direction]
        outputs.append(_attention_pool(heads, batch)[0])
    return np.concatenate(outputs)


class TrainingPass:
    """A forward pass that computes window ``outputs`` and caches all hidden states for backpropagation.

    A token id must not appear at the same position in two windows.
    """

    def __init__(
        self, parameters: Parameters, inputs: np.ndarray, token_ids: np.ndarray
    ):
        self.parameters = parameters
        self.inputs = inputs
        self.codes = token_ids
        self.projected = _project_inputs(parameters, inputs)
        self.steps = list(_iter_recurrent_steps(parameters, self.projected, token_ids))
        self.heads = np.zeros((*token_ids.shape, 2), inputs.dtype)
        for direction, t, state, _ in self.steps:
            self.heads[t] += state @ parameters["heads"][direction]
        self.outputs, self.attention = _attention_pool(self.heads, token_ids)

    def gradients(self, grad_output: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Backpropagate ``grad_output`` through time and return the parameter and input gradients."""
        grad_value = grad_output * self.attention
        grad_heads = np.stack(
            [grad_value * (self.heads[..., 1] - self.outputs), grad_value], axis=-1
        )
        grads = {
            name: np.zeros_like(self.parameters[name])
            for name in ("recurrent", "heads")
        }
        grad_projected = np.zeros_like(self.projected)
        grad_carry = [0, 0]

        for (
            direction,
            t,
            state,
            (prev_state, gates, candidate, recurrent_term),
        ) in reversed(self.steps):
            grads["heads"][direction] += state.T @ grad_heads[t]
            grad_state = (
                grad_carry[direction]
                + grad_heads[t] @ self.parameters["heads"][direction].T
            )
            grad_candidate = grad_state * gates[_UPDATE] * (1 - candidate**2)
            grad_gates = np.stack(
                [
                    grad_state * (candidate - prev_state),
                    grad_candidate * recurrent_term,
                    grad_candidate,
                ]
            )
            grad_gates[:_PROPOSAL] *= gates * (1 - gates)
            grad_projected[direction][:, self.codes[t]] += grad_gates
            grad_gates[_PROPOSAL] *= gates[_RESET]
            grads["recurrent"][direction] += prev_state.T @ grad_gates
            grad_via_gates = (
                grad_gates @ self.parameters["recurrent"][direction].mT
            ).sum(axis=0)
            grad_carry[direction] = grad_state * (1 - gates[_UPDATE]) + grad_via_gates

        grad_projected = grad_projected[:, :, :-1]
        grads["input"] = self.inputs.T @ grad_projected
        return grads, (grad_projected @ self.parameters["input"].mT).sum(axis=(0, 1))


def _project_inputs(parameters: Parameters, inputs: np.ndarray) -> np.ndarray:
    """Precompute each word's input projection for every gate. The last row is for padding."""
    return np.pad(inputs, ((0, 1), (0, 0))) @ parameters["input"]


def _iter_recurrent_steps(
    parameters: Parameters, projected: np.ndarray, token_ids: np.ndarray
) -> Iterator[tuple]:
    """Yield each hidden state with its intermediate activations, for the forward then the backward direction."""
    timesteps = range(len(token_ids))
    for direction, order in enumerate((timesteps, reversed(timesteps))):
        state = np.zeros((token_ids.shape[1], projected.shape[-1]), projected.dtype)
        for t in order:
            input_proj = projected[direction].take(token_ids[t], axis=1)
            state_proj = state @ parameters["recurrent"][direction]
            prev_state = state
            gates = sigmoid(input_proj[:_PROPOSAL] + state_proj[:_PROPOSAL])
            candidate = np.tanh(
                input_proj[_PROPOSAL] + gates[_RESET] * state_proj[_PROPOSAL]
            )
            state = prev_state + gates[_UPDATE] * (candidate - prev_state)
            yield direction, t, state, (
                prev_state,
                gates,
                candidate,
                state_proj[_PROPOSAL],
            )


def _attention_pool(
    heads: np.ndarray, token_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's attention-weighted mean value and the softmax attention weights."""
    scores = np.where(token_ids < 0, -np.inf, heads[..., 0])
    weights = np.exp(scores - scores.max(axis=0))
    weights /= weights.sum(axis=0)
    return (weights * heads[..., 1]).sum(axis=0), weights
