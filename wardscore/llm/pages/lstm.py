"""A bidirectional LSTM for sequence labelling, implemented in NumPy.

Sequences are concatenated into one matrix. Each time step advances all active sequences in both directions at
once, so no padding or truncation is needed.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from wardscore.llm.batches import lengths_to_offsets

_DIRECTION_INDICES = np.array([[0], [1]])


class BiLstm(NamedTuple):
    """Model weights. The gate and output weights have one slice per direction."""

    embedding: np.ndarray
    gates: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    shortcut: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, input_dim: int, embedded: int, hidden: int, random: np.random.Generator
    ) -> "BiLstm":
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        gate_bias = np.zeros((2, 1, 4 * hidden), np.float32)
        gate_bias[..., hidden : 2 * hidden] = 1
        gates = init_weights(
            (embedded + hidden) ** -0.5, 2, embedded + hidden, 4 * hidden
        )
        readout = (
            init_weights(0.1, 2, hidden),
            init_weights(0.1, embedded),
            np.zeros(1, np.float32),
        )
        return cls(init_weights(0.1, input_dim, embedded), gates, gate_bias, *readout)

    def probabilities(
        self, feature_batches: Iterable[np.ndarray], lengths: np.ndarray
    ) -> np.ndarray:
        """Return the probability of label 1 for each row. Rows may be split across any number of batches."""
        inputs = np.vstack(
            [
                self.embedding[:0],
                *(np.tanh(batch @ self.embedding) for batch in feature_batches),
            ]
        )
        return _sigmoid(self._forward(inputs, lengths)[0])

    def gradient(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "BiLstm":
        """Compute the mean cross-entropy gradient by backpropagation through time. Labels below zero are ignored."""
        inputs = np.tanh(features @ self.embedding)
        tape = []
        logits, states = self._forward(inputs, lengths, tape)
        d_logits = (
            (_sigmoid(logits) - labels) * (labels >= 0) / max((labels >= 0).sum(), 1)
        ).astype(inputs.dtype)

        embed_dim = inputs.shape[1]
        d_inputs = np.zeros((2, *inputs.shape), inputs.dtype)
        d_gates = np.zeros_like(self.gates)
        d_gate_bias = np.zeros_like(self.gate_bias)
        d_states, d_cells = np.zeros(
            (2, 2, len(lengths), states.shape[2]), inputs.dtype
        )
        for (
            rows,
            combined,
            (input_gate, forget_gate, output_gate),
            candidate,
            prev_cell,
            cell_tanh,
        ) in reversed(tape):
            n_active = rows.shape[1]
            d_state = (
                d_states[:, :n_active] + d_logits[rows, None] * self.output[:, None]
            )
            d_cell = d_cells[:, :n_active] + d_state * output_gate * (1 - cell_tanh**2)
            d_preactivations = np.concatenate(
                [
                    d_cell * candidate * input_gate * (1 - input_gate),
                    d_cell * prev_cell * forget_gate * (1 - forget_gate),
                    d_state * cell_tanh * output_gate * (1 - output_gate),
                    d_cell * input_gate * (1 - candidate**2),
                ],
                axis=2,
            )
            d_gates += combined.mT @ d_preactivations
            d_gate_bias += d_preactivations.sum(axis=1, keepdims=True)
            d_combined = d_preactivations @ self.gates.mT
            d_inputs[_DIRECTION_INDICES, rows], d_states[:, :n_active] = (
                d_combined[..., :embed_dim],
                d_combined[..., embed_dim:],
            )
            d_cells[:, :n_active] = d_cell * forget_gate

        d_embedded = (d_inputs.sum(axis=0) + np.outer(d_logits, self.shortcut)) * (
            1 - inputs**2
        )
        d_bias = d_logits.sum(keepdims=True)
        return BiLstm(
            features.T @ d_embedded,
            d_gates,
            d_gate_bias,
            d_logits @ states,
            d_logits @ inputs,
            d_bias,
        )

    def _forward(
        self, inputs: np.ndarray, lengths: np.ndarray, tape: list | None = None
    ) -> tuple[np.ndarray, ...]:
        hidden = self.output.shape[1]
        states = np.zeros((2, len(inputs), hidden), inputs.dtype)
        state = cell = np.zeros((2, len(lengths), hidden), inputs.dtype)
        for rows in _iter_time_steps(lengths):
            combined = np.concatenate([inputs[rows], state[:, : rows.shape[1]]], axis=2)
            preactivations = combined @ self.gates + self.gate_bias
            gates = _sigmoid(preactivations[..., : 3 * hidden])
            candidate = np.tanh(preactivations[..., 3 * hidden :])
            input_gate = gates[..., :hidden]
            forget_gate = gates[..., hidden:-hidden]
            output_gate = gates[..., -hidden:]
            prev_cell = cell[:, : rows.shape[1]]
            cell = forget_gate * prev_cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            states[_DIRECTION_INDICES, rows] = state = output_gate * cell_tanh
            if tape is not None:
                tape.append(
                    (
                        rows,
                        combined,
                        (input_gate, forget_gate, output_gate),
                        candidate,
                        prev_cell,
                        cell_tanh,
                    )
                )
        return (
            np.einsum("dnh,dh->n", states, self.output)
            + inputs @ self.shortcut
            + self.bias,
            states,
        )


def train_lstm(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    steps: int,
    batch_size: int = 24,
    learning_rate: float = 0.02,
) -> BiLstm:
    """Train on (features, labels) sequences using Adam with weight decay. Training is deterministic."""
    rng = np.random.default_rng(0)
    model = BiLstm.untrained(
        examples[0][0].shape[1], embedded=32, hidden=24, random=rng
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        features, labels = zip(
            *(examples[index] for index in rng.integers(len(examples), size=batch_size))
        )
        grads = model.gradient(
            np.vstack(features),
            np.array([len(seq) for seq in labels]),
            np.concatenate(labels),
        )
        step_size = learning_rate * min(1, 2 * (1 - step / (steps + 1)))
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            weights -= step_size * (update + 0.05 * weights)
    return model


def _iter_time_steps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each step's forward and backward row indices, longest sequence first so active sequences form a prefix."""
    order = np.argsort(-lengths, kind="stable")
    offsets = lengths_to_offsets(lengths)[order]
    neg_lengths = -lengths[order]
    start_rows = np.stack([offsets, offsets - neg_lengths - 1])
    directions = np.array([[1], [-1]])
    for step in range(lengths.max(initial=0)):
        yield start_rows[:, : np.searchsorted(neg_lengths, -step)] + step * directions


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
