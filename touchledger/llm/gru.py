"""A bidirectional GRU with attention pooling, and an Adam optimizer to train it.

Arrays have shape (time, direction, feature, batch), so a single matrix product per time step
covers both directions and the whole batch.
"""

from dataclasses import dataclass, field
from typing import Self

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class _ForwardCache:
    """Forward-pass activations saved for backpropagation."""

    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    values: np.ndarray
    logits: np.ndarray


@dataclass(frozen=True)
class AttentiveGru:
    """A bidirectional GRU with attention pooling that outputs one logit per sequence."""

    weights: Weights

    @classmethod
    def initial(cls, rng: np.random.Generator, inputs: int, hidden: int) -> Self:
        """Initialize a network with small random weights."""
        shapes = {
            "input": (2, 3 * hidden, inputs),
            "recurrent": (2, 3 * hidden, hidden),
            "attention": (2 * hidden,),
            "output": (2 * hidden,),
        }
        weights = {
            name: rng.normal(0, shape[-1] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {"gate_bias": np.zeros((2, 3 * hidden, 1)), "bias": np.zeros(1)}
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return one logit per sequence; attention ignores positions where ``mask`` is false."""
        return self._forward(inputs, mask, remember=False).logits

    def gradients(
        self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the mean cross-entropy with respect to weights and inputs."""
        weights = self.weights
        cache = self._forward(inputs, mask, remember=True)
        d_logits = ((sigmoid(cache.logits) - labels) / len(labels)).astype(inputs.dtype)
        d_values = d_logits * cache.attention
        d_scores = d_values * (cache.values - (cache.logits - weights["bias"]))
        d_states = (
            weights["output"][:, None] * d_values[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_forward, d_backward = np.split(d_states, 2, axis=1)
        d_states = np.stack([d_forward, d_backward[::-1]], axis=1)

        d_hidden, d_input_proj, d_recurrent = 0, [], 0
        for d_state, step in zip(d_states[::-1], reversed(cache.steps)):
            prev_state, reset, update, candidate_proj, candidate = step
            d_hidden = d_hidden + d_state
            d_candidate = d_hidden * update * (1 - candidate**2)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_update = d_hidden * (candidate - prev_state) * update * (1 - update)
            d_input_proj.append(
                np.concatenate([d_reset, d_update, d_candidate], axis=1)
            )
            d_hidden_proj = np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1
            )
            d_recurrent = d_recurrent + d_hidden_proj @ prev_state.mT
            d_hidden = d_hidden * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
        d_input_proj = np.stack(d_input_proj[::-1])

        d_inputs = weights["input"].mT @ d_input_proj
        return {
            "input": (d_input_proj @ cache.inputs.mT).sum(axis=0),
            "recurrent": d_recurrent,
            "attention": np.einsum("tfs,ts->f", cache.states, d_scores),
            "output": np.einsum("tfs,ts->f", cache.states, d_values),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "bias": d_logits.sum(keepdims=True),
        }, d_inputs[:, 0] + d_inputs[::-1, 1]

    def _forward(
        self, inputs: np.ndarray, mask: np.ndarray, remember: bool
    ) -> _ForwardCache:
        weights = self.weights
        hidden = weights["recurrent"].shape[-1]
        bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
        state = np.zeros((2, hidden, inputs.shape[-1]), inputs.dtype)
        steps = []
        states = np.empty((len(inputs), 2 * hidden, inputs.shape[-1]), inputs.dtype)
        for t, step_input in enumerate(bidir_inputs):
            input_proj = weights["input"] @ step_input + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, : 2 * hidden] + hidden_proj[:, : 2 * hidden])
            reset = gates[:, :hidden]
            update = gates[:, hidden:]
            candidate_proj = hidden_proj[:, 2 * hidden :]
            candidate = np.tanh(input_proj[:, 2 * hidden :] + reset * candidate_proj)
            if remember:
                steps.append((state, reset, update, candidate_proj, candidate))
            state = state + update * (candidate - state)
            states[t, :hidden], states[-1 - t, hidden:] = state

        scores = np.where(mask, weights["attention"] @ states, -1e4)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        values = weights["output"] @ states
        logits = (attention * values).sum(axis=0) + weights["bias"]
        return _ForwardCache(bidir_inputs, steps, states, attention, values, logits)


@dataclass
class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    weights: Weights
    steps: int = 0
    _moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one gradient update to the weights."""
        self.steps += 1
        for name, gradient in gradients.items():
            avg, avg_sq = self._moments.get(name, (0, 0))
            avg = 0.9 * avg + 0.1 * gradient
            avg_sq = 0.99 * avg_sq + 0.01 * gradient**2
            self._moments[name] = avg, avg_sq
            scale = np.sqrt(avg_sq / (1 - 0.99**self.steps)) + 1e-8
            self.weights[name] -= learning_rate * avg / (1 - 0.9**self.steps) / scale
