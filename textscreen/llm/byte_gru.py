"""A small bidirectional GRU that predicts class probabilities for every byte of a window.

Gates and candidate states use piecewise linear activations, which makes a step several times
cheaper than with exponentials. Both directions are computed together. Input windows have shape
``[position, window]``.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from textscreen.llm.ragged import run_starts

PADDING = 256
SYMBOLS = 257
RESET, UPDATE, CANDIDATE = range(3)
# Padding forces the update gate to 0, so it leaves the state unchanged and gets no gradient.
CLOSED_GATE_LOGIT = -1e4


class StepActivations(NamedTuple):
    """Activations of one time step, each with shape ``[direction, window, unit]``."""

    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


@dataclass(frozen=True)
class ByteGru:
    """GRU weights. Also used to hold their gradients, which have the same shapes."""

    inputs: np.ndarray  # [gate, direction and symbol, unit]
    recurrent: np.ndarray  # [gate, direction, unit, unit]
    outputs: np.ndarray  # [direction, class, unit]
    bias: np.ndarray  # [class, 1, 1]

    @classmethod
    def initial(
        cls, n_units: int, n_classes: int, rng: np.random.Generator
    ) -> "ByteGru":
        inputs = rng.normal(0, 0.15, (3, 2 * SYMBOLS, n_units))
        inputs[RESET] += 0.7
        # Initialise units with different time scales: some track characters, others whole words.
        inputs[UPDATE] = np.geomspace(0.05, 0.9, n_units)
        inputs[UPDATE, PADDING::SYMBOLS] = CLOSED_GATE_LOGIT
        recurrent = rng.normal(0, 0.3 / np.sqrt(n_units), (3, 2, n_units, n_units))
        recurrent[UPDATE] = 0
        outputs = rng.normal(0, 0.5, (2, n_classes, n_units))
        bias = np.zeros((n_classes, 1, 1))
        return cls(
            *(param.astype(np.float32) for param in (inputs, recurrent, outputs, bias))
        )

    def arrays(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.recurrent, self.outputs, self.bias

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities with shape ``[class, position, window]``; 0 at padded positions."""
        return self._read_out(self._states(_bidirectional_inputs(windows)), windows)

    def loss_and_gradient(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "ByteGru"]:
        """Compute mean per-byte cross-entropy and its gradient by backpropagation through time."""
        symbols = _bidirectional_inputs(windows)
        activations = []
        is_valid = windows != PADDING
        states = self._states(symbols, activations)
        probabilities = self._read_out(states, windows)
        one_hot = (labels == np.arange(len(self.bias))[:, None, None]) & is_valid
        loss = -np.log(probabilities[one_hot] + 1e-30).mean()
        d_logits = (probabilities - one_hot) / int(is_valid.sum())
        d_direction_logits = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
            2, len(self.bias), -1
        )
        d_states = (d_direction_logits.mT @ self.outputs).reshape(states.shape)
        prev_states = np.concatenate(
            [np.zeros_like(states[:, :1]), states[:, :-1]], axis=1
        )

        d_input_proj, d_hidden_proj = np.empty((2, 3, *states.shape), states.dtype)
        d_prev_state = 0
        for t, (reset, update, hidden_proj, candidate, _) in reversed(
            list(enumerate(activations))
        ):
            d_state = d_states[:, t] + d_prev_state
            d_gates = d_input_proj[:, :, t]
            d_gates[CANDIDATE] = d_state * update * (np.abs(candidate) < 1)
            d_gates[UPDATE] = (
                d_state * (candidate - prev_states[:, t]) * _is_unsaturated(update)
            )
            d_gates[RESET] = d_gates[CANDIDATE] * hidden_proj * _is_unsaturated(reset)
            d_hidden_proj[:, :, t] = d_gates
            d_hidden_proj[CANDIDATE, :, t] *= reset
            d_prev_state = d_state * (1 - update) + (
                d_hidden_proj[:, :, t] @ self.recurrent.mT
            ).sum(0)

        n_units = states.shape[-1]
        flat_symbols = symbols.reshape(-1)
        order = np.argsort(flat_symbols.astype(np.int16), kind="stable")
        starts = run_starts(flat_symbols[order])
        d_inputs = np.zeros_like(self.inputs)
        sorted_grads = d_input_proj.reshape(3, -1, n_units).take(order, axis=1)
        d_inputs[:, flat_symbols[order[starts]]] = np.add.reduceat(
            sorted_grads, starts, axis=1
        )
        return float(loss), ByteGru(
            d_inputs,
            prev_states.reshape(2, -1, n_units).mT
            @ d_hidden_proj.reshape(3, 2, -1, n_units),
            d_direction_logits @ states.reshape(2, -1, n_units),
            d_logits.sum(axis=(1, 2), keepdims=True),
        )

    def _states(
        self, symbols: np.ndarray, activations: list[StepActivations] | None = None
    ) -> np.ndarray:
        """Return states ``[direction, position, window, unit]``; fill ``activations`` if given."""
        states = np.empty((*symbols.shape, self.inputs.shape[-1]), self.inputs.dtype)
        state = np.zeros_like(states[:, 0])
        for t in range(symbols.shape[1]):
            input_proj = self.inputs.take(symbols[:, t], axis=1)
            hidden_proj = state @ self.recurrent
            gates = input_proj[:CANDIDATE]
            candidate = input_proj[CANDIDATE]
            gates += hidden_proj[:CANDIDATE]
            reset, update = gates.clip(0, 1, out=gates)
            candidate += reset * hidden_proj[CANDIDATE]
            candidate.clip(-1, 1, out=candidate)
            states[:, t] = state = state + update * (candidate - state)
            if activations is not None:
                activations.append(
                    StepActivations(
                        reset, update, hidden_proj[CANDIDATE], candidate, state
                    )
                )
        return states

    def _read_out(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        direction_logits = self.outputs @ states.reshape(2, windows.size, -1).mT
        forward, backward = direction_logits.reshape(2, -1, *windows.shape)
        logits = forward + backward[:, ::-1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits * ((windows != PADDING) / exp_logits.sum(axis=0))


def _bidirectional_inputs(windows: np.ndarray) -> np.ndarray:
    """Return the embedding indices for each direction, reversed for the backward direction."""
    return np.stack([windows, windows[::-1] + SYMBOLS]).astype(np.intp)


def _is_unsaturated(gate: np.ndarray) -> np.ndarray:
    return (gate > 0) & (gate < 1)
