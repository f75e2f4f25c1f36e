"""A small bidirectional gated recurrent network over bytes, in numpy.

Arrays keep features first and sequences last.  Each direction has one input
column per byte value for its update gate, reset gate and candidate state.
"""

from __future__ import annotations

import numpy as np

#: Input column for positions beyond the end of a sequence.
PAD = 256


def _sigmoid(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteGru:
    """Labels every byte of fixed-length windows with class probabilities."""

    def __init__(self, classes: int, hidden: int = 8, seed: int = 0):
        rng, h = np.random.default_rng(seed), hidden
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.hidden = h
        self.weights = {"out": draw(classes, 2 * h, scale=0.3), "bias": np.zeros((classes, 1), np.float32)}
        for side in ("forward", "backward"):
            self.weights[f"{side}_input"] = draw(3 * h, PAD + 1, scale=0.3)
            self.weights[f"{side}_state"] = draw(3 * h, h, scale=0.3)

    def _run(self, windows: np.ndarray, side: str, keep: bool):
        """States after each position; with ``keep`` also what the backward pass needs."""
        h, steps, count = self.hidden, len(windows), windows.shape[1]
        inputs, recurrent = self.weights[f"{side}_input"], self.weights[f"{side}_state"]
        order = range(steps) if side == "forward" else range(steps - 1, -1, -1)
        states, state, tape = np.empty((steps, h, count), np.float32), np.zeros((h, count), np.float32), []
        for t in order:
            x, u = inputs.take(windows[t], axis=1), recurrent @ state
            gates = _sigmoid(x[:2 * h] + u[:2 * h])
            update, reset = gates[:h], gates[h:]
            new = np.tanh(x[2 * h:] + reset * u[2 * h:])
            if keep:
                tape.append((t, state, update, reset, new, u[2 * h:]))
            state = new + update * (state - new)
            states[t] = state
        return states, tape

    def _position_probabilities(self, forward, backward):
        both = np.concatenate([forward, backward], axis=1)
        logits = np.matmul(self.weights["out"], both) + self.weights["bias"]
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        return logits / logits.sum(axis=1, keepdims=True), both

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Sum over positions of the class probabilities: (classes, count).

        ``windows`` is (positions, count) of byte values or ``PAD``; padding has no label.
        """
        labels, _ = self._position_probabilities(self._run(windows, "forward", False)[0],
                                                 self._run(windows, "backward", False)[0])
        return (labels * (windows != PAD)[:, None]).sum(axis=0)

    def gradients(self, windows: np.ndarray, classes: np.ndarray) -> tuple[float, dict]:
        """Mean cross-entropy over all positions and its gradient, by backpropagation through time."""
        runs = {side: self._run(windows, side, True) for side in ("forward", "backward")}
        labels, both = self._position_probabilities(runs["forward"][0], runs["backward"][0])
        real, count, h = (windows != PAD)[:, None], np.arange(windows.shape[1]), self.hidden
        total = max(1, int(real.sum()))
        loss = -float((np.log(labels[:, classes, count] + 1e-9) * real[:, 0]).sum()) / total
        error = labels
        error[:, classes, count] -= 1
        error = error * real / total
        grads = {"out": np.einsum("tcn,thn->ch", error, both), "bias": error.sum(axis=(0, 2))[:, None]}
        back = np.matmul(self.weights["out"].T, error)
        for i, side in enumerate(("forward", "backward")):
            recurrent = self.weights[f"{side}_state"]
            g_in, g_rec = np.zeros_like(self.weights[f"{side}_input"]), np.zeros_like(recurrent)
            carry = np.zeros((h, windows.shape[1]), np.float32)
            for t, state, update, reset, new, u in reversed(runs[side][1]):
                g = carry + back[t, i * h:(i + 1) * h]
                g_new = g * (1 - update) * (1 - new * new)
                g_update = g * (state - new) * update * (1 - update)
                g_reset = g_new * u * reset * (1 - reset)
                g_x = np.concatenate([g_update, g_reset, g_new])
                g_u = np.concatenate([g_update, g_reset, g_new * reset])
                g_rec += g_u @ state.T
                np.add.at(g_in.T, windows[t], g_x.T)
                carry = g * update + recurrent.T @ g_u
            grads[f"{side}_input"], grads[f"{side}_state"] = g_in, g_rec
        return loss, grads

    def fit(self, windows: np.ndarray, classes: np.ndarray, steps: int, batch: int = 128, rate: float = 0.02,
            seed: int = 0) -> None:
        """Adam over random batches of ``windows`` (positions, count)."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(0, windows.shape[1], batch)
            _, grads = self.gradients(windows[:, pick], classes[pick])
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] = (self.weights[k] - pace * move).astype(np.float32)
