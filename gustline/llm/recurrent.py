"""Forward and backward passes of a bidirectional GRU with attention pooling.

The last array axis is the batch axis, with one entry per window. Both directions run in one loop.
"""

import numpy as np

from gustline.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    return {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "query": rng.normal(0, 0.1, 2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "output_bias": np.zeros(1),
    }


class ForwardPass:
    """A forward pass over inputs of shape (steps, features, windows), with one logit per window."""

    def __init__(
        self, weights: Weights, inputs: np.ndarray, for_training: bool = False
    ):
        hidden_size = weights["recurrent"].shape[-1]
        self._weights, self._gates = weights, []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._states = np.zeros(
            (len(inputs) + 1, 2, hidden_size, inputs.shape[-1]), inputs.dtype
        )
        for step, step_input in enumerate(self._inputs):
            state = self._states[step]
            input_proj = weights["input"] @ step_input + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:])
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            hidden_proj = hidden_proj[:, :hidden_size]
            candidate = np.tanh(input_proj[:, :hidden_size] + reset * hidden_proj)
            self._states[step + 1] = state + update * (candidate - state)
            if for_training:
                self._gates.append((update, reset, hidden_proj, candidate))

        self._read = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        scores = weights["query"] @ self._read
        self._values = weights["output"] @ self._read
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self._pooled = (self.attention * self._values).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate `grad_logits` and return the loss gradients for the weights and inputs."""
        weights = self._weights
        grad_values = self.attention * grad_logits
        grad_scores = grad_values * (self._values - self._pooled)
        grad_outputs = weights["output"][:, None] * grad_values[:, None]
        grad_outputs += weights["query"][:, None] * grad_scores[:, None]
        grad_forward, grad_backward = np.split(grad_outputs, 2, axis=1)
        grad_states = np.stack([grad_forward, grad_backward[::-1]], axis=1)

        grad_input_proj = []
        grad_hidden_proj = []
        grad_state = 0
        for step in reversed(range(len(grad_states))):
            update, reset, hidden_proj, candidate = self._gates[step]
            grad_state = grad_state + grad_states[step]
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = (
                grad_state * (candidate - self._states[step]) * update * (1 - update)
            )
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_input_proj.append(
                np.concatenate([grad_candidate, grad_update, grad_reset], axis=1)
            )
            grad_hidden_proj.append(
                np.concatenate(
                    [grad_candidate * reset, grad_update, grad_reset], axis=1
                )
            )
            grad_state = (
                grad_state * (1 - update)
                + weights["recurrent"].mT @ grad_hidden_proj[-1]
            )
        grad_input_proj = np.stack(grad_input_proj[::-1])
        grad_hidden_proj = np.stack(grad_hidden_proj[::-1])

        grad_inputs = weights["input"].mT @ grad_input_proj
        grad_weights = {
            "input": (grad_input_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": (grad_hidden_proj @ self._states[:-1].mT).sum(axis=0),
            "gate_bias": grad_input_proj.sum(axis=(0, 3))[..., None],
            "query": np.einsum("thw,tw->h", self._read, grad_scores),
            "output": np.einsum("thw,tw->h", self._read, grad_values),
            "output_bias": grad_logits.sum(keepdims=True),
        }
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015) with sparse row updates for embedding tables."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def update(
        self, name: str, gradient: np.ndarray, learning_rate: float, step: int, rows=...
    ) -> None:
        first_moment = self._means[name][rows] = (
            0.9 * self._means[name][rows] + 0.1 * gradient
        )
        second_moment = self._squares[name][rows] = (
            0.99 * self._squares[name][rows] + 0.01 * gradient**2
        )
        denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4
        self._weights[name][rows] -= (
            learning_rate * first_moment / (1 - 0.9**step) / denominator
        )
