"""A bidirectional GRU with attention pooling and one logistic output, in NumPy.

Inputs have shape (step, feature, sequence), with a mask of shape (step, sequence) that is false at
padded positions. Both directions are computed together, stacked along an axis of length two.
"""

from typing import NamedTuple

import numpy as np


class Weights(NamedTuple):
    """Model parameters. Gate rows are ordered as update gate, reset gate, candidate state."""

    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> "Weights":
        def sample_normal(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        return cls(
            from_input=sample_normal(2, 3 * hidden_size, input_size),
            from_state=sample_normal(2, 3 * hidden_size, hidden_size),
            gate_bias=np.zeros((2, 3 * hidden_size, 1), np.float32),
            attention=sample_normal(2 * hidden_size),
            output=sample_normal(2 * hidden_size),
            output_bias=np.zeros(1, np.float32),
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def compute_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Run the forward pass and return one logit per sequence."""
    return _attention_pool(
        weights, _compute_hidden_states(weights, inputs, mask), mask
    )[0]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, targets: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean cross-entropy with respect to the weights and inputs."""
    cache: list[tuple] = []
    states = _compute_hidden_states(weights, inputs, mask, cache)
    logits, attention, values = _attention_pool(weights, states, mask)
    d_logits = (sigmoid(logits) - targets) / len(targets)
    d_values = attention * d_logits
    d_scores = d_values * (values - (logits - weights.output_bias))
    d_states = (
        weights.output[:, None] * d_values[:, None]
        + weights.attention[:, None] * d_scores[:, None]
    )
    d_forward, d_backward = np.split(d_states, 2, axis=1)
    d_steps = np.stack([d_forward, d_backward[::-1]], axis=1)

    d_state = 0
    d_input_projs = []
    d_from_state = np.zeros_like(weights.from_state)
    for d_step, (prev_state, update, reset, recurrent, candidate) in zip(
        d_steps[::-1], cache[::-1]
    ):
        d_state = d_state + d_step
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * recurrent * reset * (1 - reset)
        d_input_projs.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
        d_state_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        d_from_state += d_state_proj @ prev_state.swapaxes(1, 2)
        d_state = (
            d_state * (1 - update) + weights.from_state.swapaxes(1, 2) @ d_state_proj
        )
    d_input_proj = np.stack(d_input_projs[::-1])
    d_inputs = weights.from_input.swapaxes(1, 2) @ d_input_proj
    d_weights = Weights(
        from_input=(d_input_proj @ _stack_bidirectional(inputs).swapaxes(2, 3)).sum(
            axis=0
        ),
        from_state=d_from_state,
        gate_bias=d_input_proj.sum(axis=(0, 3))[..., None],
        attention=np.einsum("tb,thb->h", d_scores, states),
        output=np.einsum("tb,thb->h", d_values, states),
        output_bias=d_logits.sum(keepdims=True),
    )
    return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer that updates weights in place (Kingma and Ba, 2015)."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = [np.zeros_like(param) for param in weights]
        self._squares = [np.zeros_like(param) for param in weights]

    def step(self, grads: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, grad, mean, mean_square in zip(
            self._weights, grads, self._means, self._squares
        ):
            mean += 0.1 * (grad - mean)
            mean_square += 0.001 * (grad**2 - mean_square)
            param -= learning_rate * mean / (np.sqrt(mean_square) + 1e-8)


def _stack_bidirectional(steps: np.ndarray) -> np.ndarray:
    return np.stack([steps, steps[::-1]], axis=1)


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return both directions' hidden states at each step. Padding leaves the state unchanged."""
    hidden_size = weights.from_state.shape[-1]
    states = np.empty((len(inputs), 2 * hidden_size, inputs.shape[-1]), inputs.dtype)
    state = np.zeros((2, hidden_size, inputs.shape[-1]), inputs.dtype)
    step_masks = _stack_bidirectional(mask.astype(inputs.dtype))[:, :, None]
    for step, x in enumerate(_stack_bidirectional(inputs)):
        input_proj = weights.from_input @ x + weights.gate_bias
        state_proj = weights.from_state @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + state_proj[:, :-hidden_size])
        update = gates[:, :hidden_size] * step_masks[step]
        reset = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, -hidden_size:] + reset * state_proj[:, -hidden_size:]
        )
        if cache is not None:
            cache.append(
                (state, update, reset, state_proj[:, -hidden_size:], candidate)
            )
        state = state + update * (candidate - state)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state
    return states


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the logits, plus each step's attention weight and unweighted output value."""
    scores = np.where(mask, weights.attention @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    values = weights.output @ states
    return (attention * values).sum(axis=0) + weights.output_bias, attention, values
