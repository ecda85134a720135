"""A bidirectional gated recurrent network with attention pooling, and its gradients.

See Cho et al. (2014) for the GRU cell. Arrays are laid out as ``(step, direction, feature,
sequence)``, so that both directions of a whole batch advance with one matrix multiplication.
"""

from dataclasses import dataclass

import numpy as np

from reelstats.llm.arrays import sigmoid


@dataclass(frozen=True)
class _ForwardCache:
    """Forward-pass activations cached for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    opinions: np.ndarray


class AttentiveGru:
    """A bidirectional GRU with attention pooling that outputs one logit per sequence."""

    def __init__(self, n_inputs: int, n_hidden: int, rng: np.random.Generator) -> None:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        self.n_hidden = n_hidden
        self.weights = {
            "input": init_weights(2, 3 * n_hidden, n_inputs),
            "recurrent": init_weights(2, 3 * n_hidden, n_hidden) / 2,
            "gate_bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
            "attention": init_weights(2 * n_hidden),
            "output": init_weights(2 * n_hidden),
            "output_bias": np.zeros(1, np.float32),
        }

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return logits for ``inputs[step, sequence, feature]``; ``mask`` is false for padding."""
        return self._forward(inputs, mask, remember=False).logits

    def gradients(
        self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return gradients of the mean logistic loss with respect to the weights and ``inputs``."""
        weights, n_hidden = self.weights, self.n_hidden
        cache = self._forward(inputs, mask, remember=True)
        d_logits = ((sigmoid(cache.logits) - labels) / len(labels)).astype(inputs.dtype)
        d_step_logits = cache.attention * d_logits
        d_scores = d_step_logits * (
            cache.opinions - (cache.logits - weights["output_bias"])
        )
        d_concat = weights["output"][:, None] * d_step_logits[:, None]
        d_concat += weights["attention"][:, None] * d_scores[:, None]
        d_states = np.stack([d_concat[:, :n_hidden], d_concat[::-1, n_hidden:]], axis=1)

        d_input_proj = np.empty(
            (len(inputs), 2, 3 * n_hidden, len(labels)), inputs.dtype
        )
        d_recurrent = np.zeros_like(weights["recurrent"])
        d_state = 0
        for step in reversed(range(len(inputs))):
            prev_state, reset, update, candidate_proj, candidate = cache.steps[step]
            d_state = d_state + d_states[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_input_proj[step] = np.concatenate(
                [d_reset, d_update, d_candidate], axis=1
            )
            d_hidden_proj = np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1
            )
            d_recurrent += d_hidden_proj @ prev_state.swapaxes(1, 2)
            d_state = (
                d_state * (1 - update)
                + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj
            )

        d_inputs = d_input_proj.swapaxes(2, 3) @ weights["input"]
        d_weights = {
            "input": (d_input_proj @ cache.inputs).sum(axis=0),
            "recurrent": d_recurrent,
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tb,thb->h", d_scores, cache.states),
            "output": np.einsum("tb,thb->h", d_step_logits, cache.states),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]

    def _forward(
        self, inputs: np.ndarray, mask: np.ndarray, remember: bool
    ) -> _ForwardCache:
        weights, n_hidden = self.weights, self.n_hidden
        seq_len, batch_size = mask.shape
        bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
        bidir_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(
            inputs.dtype
        )
        state = np.zeros((2, n_hidden, batch_size), inputs.dtype)
        states = np.empty((seq_len, 2 * n_hidden, batch_size), inputs.dtype)
        steps = []
        for step in range(seq_len):
            input_proj = weights["input"] @ bidir_inputs[step].swapaxes(1, 2)
            input_proj += weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden]
            )
            reset = gates[:, :n_hidden]
            update = gates[:, n_hidden:] * bidir_mask[step]
            candidate_proj = hidden_proj[:, 2 * n_hidden :]
            candidate = np.tanh(input_proj[:, 2 * n_hidden :] + reset * candidate_proj)
            if remember:
                steps.append((state, reset, update, candidate_proj, candidate))
            state = state + update * (candidate - state)
            states[step, :n_hidden], states[-1 - step, n_hidden:] = state

        scores = np.where(mask, weights["attention"] @ states, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        # The output layer is linear, so it can be applied to each hidden state before pooling.
        step_logits = weights["output"] @ states
        logits = (attention * step_logits).sum(axis=0) + weights["output_bias"]
        return _ForwardCache(
            logits, bidir_inputs, steps, states, attention, step_logits
        )


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the named weight arrays in place."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(array) for name, array in weights.items()}
        self._squares = {name: np.zeros_like(array) for name, array in weights.items()}

    def descend(self, gradients: dict[str, np.ndarray], lr: float) -> None:
        """Apply one optimisation step using ``gradients`` and learning rate ``lr``."""
        self._steps += 1
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )
