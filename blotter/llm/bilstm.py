"""A bidirectional LSTM for binary sequence labelling, with one logit per element (Graves and Schmidhuber, 2005)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from blotter.llm.learning import PackedSequences, sigmoid


class _ForwardCache(NamedTuple):
    """Activations cached for the backward pass. ``gates``, ``cells`` and ``hidden`` are in packed order."""

    embedded: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    hidden: np.ndarray
    summary: np.ndarray
    logits: np.ndarray


class BiLstm(NamedTuple):
    """A dense embedding layer, one LSTM per direction, and a linear layer over the concatenated outputs of all three.

    The first axis of the LSTM weights is the direction. The last axis holds the input, forget and output gates and
    the candidate cell state.
    """

    embedding: np.ndarray
    embedding_bias: np.ndarray
    from_input: np.ndarray
    from_hidden: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, input_dim: int, embed_dim: int, hidden_dim: int, rng: np.random.Generator
    ) -> BiLstm:
        """Initialize a model with small random weights and a forget gate bias of 1, so the gates start mostly open."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.08, shape).astype(np.float32)

        gate_bias = np.zeros((2, 1, 4 * hidden_dim), np.float32)
        gate_bias[..., hidden_dim : 2 * hidden_dim] = 1
        lstm_params = (
            init_weights(2, embed_dim, 4 * hidden_dim),
            init_weights(2, hidden_dim, 4 * hidden_dim),
            gate_bias,
        )
        return cls(
            init_weights(input_dim, embed_dim),
            init_weights(embed_dim),
            *lstm_params,
            init_weights(embed_dim + 2 * hidden_dim),
            init_weights(1),
        )

    def logits(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one logit per row of ``features``, which holds concatenated sequences of the given ``lengths``."""
        return self._forward(features, PackedSequences.of(lengths)).logits

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, targets: np.ndarray
    ) -> BiLstm:
        """Compute gradients of the summed cross-entropy by backpropagation through time. NaN targets are ignored."""
        packed = PackedSequences.of(lengths)
        hidden_dim = self.from_hidden.shape[1]
        cache = self._forward(features, packed)
        d_logits = np.nan_to_num(sigmoid(cache.logits) - targets)
        d_embedded, *d_lstm_outputs = np.split(
            np.outer(d_logits, self.output), [-2 * hidden_dim, -hidden_dim], axis=1
        )
        d_hidden = packed.states(hidden_dim, 0.0)
        d_hidden[:, : len(features)] = [
            grad[order] for grad, order in zip(d_lstm_outputs, packed.order)
        ]
        d_gates, prev_hidden = self._backward(cache, packed, d_hidden)
        d_embedded = (
            d_embedded + packed.restore(d_gates @ self.from_input.mT).sum(axis=0)
        ) * (cache.embedded > 0)
        return BiLstm(
            features.T @ d_embedded,
            d_embedded.sum(axis=0),
            cache.embedded[packed.order].mT @ d_gates,
            prev_hidden.mT @ d_gates,
            d_gates.sum(axis=1, keepdims=True),
            d_logits @ cache.summary,
            d_logits.sum(keepdims=True),
        )

    def _forward(self, features: np.ndarray, packed: PackedSequences) -> _ForwardCache:
        hidden_dim = self.from_hidden.shape[1]
        embedded = np.maximum(features @ self.embedding + self.embedding_bias, 0)
        gates = embedded[packed.order] @ self.from_input + self.gate_bias
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        cells = packed.states(hidden_dim, 0.0)
        hidden = packed.states(hidden_dim, 0.0)
        for curr, prev in packed.steps():
            preact = gates[:, curr] + hidden[:, prev] @ self.from_hidden
            gates[:, curr, :-hidden_dim], candidate[:, curr] = sigmoid(
                preact[..., :-hidden_dim]
            ), np.tanh(preact[..., -hidden_dim:])
            cells[:, curr] = (
                forget_gate[:, curr] * cells[:, prev]
                + input_gate[:, curr] * candidate[:, curr]
            )
            hidden[:, curr] = output_gate[:, curr] * np.tanh(cells[:, curr])
        combined = np.hstack([embedded, *packed.restore(hidden)])
        return _ForwardCache(
            embedded,
            gates,
            cells,
            hidden,
            combined,
            combined @ self.output + self.output_bias,
        )

    def _backward(
        self, cache: _ForwardCache, packed: PackedSequences, d_hidden: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients with respect to the gate pre-activations, and each step's previous hidden state."""
        input_gate, forget_gate, output_gate, candidate = np.split(
            cache.gates, 4, axis=2
        )
        activation_grads = np.concatenate(
            [
                *(gate * (1 - gate) for gate in (input_gate, forget_gate, output_gate)),
                1 - candidate**2,
            ],
            axis=2,
        )
        d_gates = np.empty_like(activation_grads)
        d_cells = np.zeros_like(d_hidden)
        prev_hidden = np.empty_like(input_gate)
        tanh_cells = np.tanh(cache.cells)
        for curr, prev in reversed(list(packed.steps())):
            d_cell = d_cells[:, curr] + d_hidden[:, curr] * output_gate[:, curr] * (
                1 - tanh_cells[:, curr] ** 2
            )
            d_activations = [
                d_cell * candidate[:, curr],
                d_cell * cache.cells[:, prev],
                d_hidden[:, curr] * tanh_cells[:, curr],
                d_cell * input_gate[:, curr],
            ]
            d_gates[:, curr] = (
                np.concatenate(d_activations, axis=2) * activation_grads[:, curr]
            )
            d_cells[:, prev] = d_cell * forget_gate[:, curr]
            d_hidden[:, prev] += d_gates[:, curr] @ self.from_hidden.mT
            prev_hidden[:, curr] = cache.hidden[:, prev]
        return d_gates, prev_hidden
