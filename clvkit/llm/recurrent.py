"""A small bidirectional gated recurrent network with attention pooling, in NumPy."""

from __future__ import annotations

import numpy as np

HIDDEN = 8
BATCH = 128
RATE = 0.01


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class AttentionGru:
    """Scores windows of word inputs, shape (windows, words, inputs), from 0 to 1.

    Two gated recurrent layers read a window forwards and backwards; attention
    weighs their states, and a logistic unit scores the weighted mean.
    """

    def __init__(self, inputs: int, hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.hidden = hidden
        self.w = {"v": weights(2 * hidden), "out": weights(2 * hidden), "bias": np.zeros(1, np.float32)}
        for side in ("f", "b"):
            self.w |= {
                f"{side}x": weights(inputs, 3 * hidden),
                f"{side}h": weights(hidden, 3 * hidden),
                f"{side}0": np.zeros(3 * hidden, np.float32),
            }

    def _states(self, x: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        size = self.hidden
        from_input = x @ self.w[f"{side}x"] + self.w[f"{side}0"]
        states = np.zeros((x.shape[1], len(x), size), from_input.dtype)
        state = np.zeros((len(x), size), from_input.dtype)
        for t in range(x.shape[1]) if side == "f" else range(x.shape[1] - 1, -1, -1):
            from_state = state @ self.w[f"{side}h"]
            gates = _sigmoid(from_input[:, t, : 2 * size] + from_state[:, : 2 * size])
            stay, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(from_input[:, t, 2 * size :] + reset * from_state[:, 2 * size :])
            if keep is not None:
                keep.append((t, state, stay, reset, new, from_state[:, 2 * size :]))
            state = new + stay * (state - new)
            states[t] = state
        return states

    def _pooled(self, x: np.ndarray, keep: dict[str, list] | None = None):
        sides = [self._states(x, s, None if keep is None else keep[s]) for s in ("f", "b")]
        states = np.concatenate(sides, axis=2).transpose(1, 0, 2)
        level = states @ self.w["v"]
        weight = np.exp(level - level.max(axis=1, keepdims=True))
        weight /= weight.sum(axis=1, keepdims=True)
        return states, weight, np.einsum("nt,nth->nh", weight, states)

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self._pooled(x)[2] @ self.w["out"] + self.w["bias"])

    def shift(self, log_odds: float) -> None:
        """Move all scores by the same log odds."""
        self.w["bias"] += np.float32(log_odds)

    def gradients(self, x: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        keep: dict[str, list] = {"f": [], "b": []}
        states, weight, pooled = self._pooled(x, keep)
        error = (_sigmoid(pooled @ self.w["out"] + self.w["bias"]) - label) / len(x)
        grad = {k: np.zeros_like(v) for k, v in self.w.items()}
        grad["out"], grad["bias"][0] = error @ pooled, error.sum()
        to_pooled = error[:, None] * self.w["out"]
        to_weight = np.einsum("nth,nh->nt", states, to_pooled)
        to_level = weight * (to_weight - (weight * to_weight).sum(axis=1, keepdims=True))
        grad["v"] = np.einsum("nt,nth->h", to_level, states)
        to_states = weight[:, :, None] * to_pooled[:, None] + to_level[:, :, None] * self.w["v"]
        for i, side in enumerate(("f", "b")):
            part = to_states[:, :, i * self.hidden : (i + 1) * self.hidden]
            later = np.zeros((len(x), self.hidden), part.dtype)
            for t, state, stay, reset, new, inner in reversed(keep[side]):
                total = part[:, t] + later
                to_new = total * (1 - stay) * (1 - new**2)
                to_stay = total * (state - new) * stay * (1 - stay)
                to_reset = to_new * inner * reset * (1 - reset)
                to_input = np.concatenate([to_stay, to_reset, to_new], axis=1)
                to_state = np.concatenate([to_stay, to_reset, to_new * reset], axis=1)
                grad[f"{side}x"] += x[:, t].T @ to_input
                grad[f"{side}0"] += to_input.sum(axis=0)
                grad[f"{side}h"] += state.T @ to_state
                later = total * stay + to_state @ self.w[f"{side}h"].T
        return grad

    def fit(self, x: np.ndarray, label: np.ndarray, steps: int, seed: int = 0) -> None:
        """Adam steps on batches that hold both labels in equal parts."""
        rng = np.random.default_rng(seed)
        groups = [g for g in (np.flatnonzero(label == 0), np.flatnonzero(label == 1)) if len(g)]
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        for step in range(1, steps + 1):
            rows = np.concatenate([rng.choice(g, BATCH // len(groups)) for g in groups])
            rate = RATE * (1 - (step - 1) / steps)
            for k, g in self.gradients(x[rows], label[rows].astype(np.float32)).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g**2 - square[k])
                size = np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8
                self.w[k] -= rate * mean[k] / (1 - 0.9**step) / size
