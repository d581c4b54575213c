"""A small bidirectional LSTM that labels every item of a sequence, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def make_parameters(rng: np.random.Generator, inputs: int, hidden: int) -> dict[str, np.ndarray]:
    made = {"out": rng.normal(0, 0.3, 2 * hidden), "out_bias": np.zeros(1)}
    for side in ("ahead", "back"):
        made[f"{side}_in"] = rng.normal(0, inputs ** -0.5, (inputs, 4 * hidden))
        made[f"{side}_state"] = rng.normal(0, hidden ** -0.5, (hidden, 4 * hidden))
        made[f"{side}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)
    return {k: v.astype(np.float32) for k, v in made.items()}


def _pass(x: np.ndarray, mask: np.ndarray, p: dict, side: str) -> tuple[np.ndarray, list]:
    """States after each step of ``x`` (step, sequence, input)."""
    size = p[f"{side}_state"].shape[0]
    h = c = np.zeros((x.shape[1], size), dtype=np.float32)
    fed = x @ p[f"{side}_in"] + p[f"{side}_bias"]
    states, kept = np.empty((*x.shape[:2], size), dtype=np.float32), []
    for t in range(len(x)):
        z = fed[t] + h @ p[f"{side}_state"]
        i, f, o = (_sigmoid(z[:, k * size: (k + 1) * size]) for k in range(3))
        g = np.tanh(z[:, 3 * size:])
        m = mask[t][:, None]
        kept.append((h, c, i, f, o, g))
        c = np.where(m, f * c + i * g, 0)
        h = np.where(m, o * np.tanh(c), 0)
        states[t] = h
    return states, kept


def _unroll(x: np.ndarray, d: np.ndarray, mask: np.ndarray, kept: list, p: dict, side: str, grads: dict) -> np.ndarray:
    """Gradient of the input, given that of the states."""
    size = d.shape[2]
    dz = np.empty((*x.shape[:2], 4 * size), dtype=np.float32)
    dh = dc = np.zeros((x.shape[1], size), dtype=np.float32)
    for t in range(len(x) - 1, -1, -1):
        h, c0, i, f, o, g = kept[t]
        m = mask[t][:, None]
        dh = (dh + d[t]) * m
        tanh = np.tanh(f * c0 + i * g)
        dc = dc * m + dh * o * (1 - tanh ** 2)
        dz[t] = np.concatenate((dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g ** 2)), axis=1)
        grads[f"{side}_state"] += h.T @ dz[t]
        dh, dc = dz[t] @ p[f"{side}_state"].T, dc * f
    grads[f"{side}_in"] += np.tensordot(x, dz, ((0, 1), (0, 1)))
    grads[f"{side}_bias"] += dz.sum(axis=(0, 1))
    return dz @ p[f"{side}_in"].T


def run(x: np.ndarray, mask: np.ndarray, p: dict, truth: np.ndarray | None = None) -> tuple[np.ndarray, dict, np.ndarray | None]:
    """Chance of label 1 for every item; with ``truth`` also gradients of the
    parameters and of ``x``.

    Sequences are columns of ``x`` and start at its first row.  Read backwards,
    the empty rows after a short sequence come first and leave no trace.
    """
    ahead, kept_ahead = _pass(x, mask, p, "ahead")
    back, kept_back = _pass(x[::-1], mask[::-1], p, "back")
    both = np.concatenate((ahead, back[::-1]), axis=2)
    chance = _sigmoid(both @ p["out"] + p["out_bias"])
    if truth is None:
        return chance, {}, None
    grads = {k: np.zeros_like(v) for k, v in p.items()}
    wrong = ((chance - truth) * mask / mask.sum()).astype(np.float32)
    grads["out"] = np.tensordot(wrong, both, ((0, 1), (0, 1)))
    grads["out_bias"] = wrong.sum(keepdims=True)[0]
    d = wrong[:, :, None] * p["out"]
    size = ahead.shape[2]
    dx = _unroll(x, d[:, :, :size], mask, kept_ahead, p, "ahead", grads)
    dx = dx + _unroll(x[::-1], d[::-1, :, size:], mask[::-1], kept_back, p, "back", grads)[::-1]
    return chance, grads, dx


class Adam:
    """Gradient steps with running means of the gradient and of its square."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float) -> None:
        self.rate, self.steps = rate, 0
        self.means = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in parameters.items()}

    def step(self, parameters: dict[str, np.ndarray], grads: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in grads.items():
            m, v = self.means[k]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            parameters[k] -= self.rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(v / (1 - 0.999 ** self.steps)) + 1e-8)
