"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Windows come as arrays of shape (steps, inputs, windows). One layer reads them
forwards and one backwards; attention weighs the hidden states of all steps,
and the weighted mean gives one logit for each window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Windows that run through the network together, so that a step stays in cache.
_BATCH = 2048

Parameters = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(x: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Hidden states of one gated recurrent layer, and what its gradient needs."""
    size = u.shape[1]
    driven = np.matmul(w, x) + b[:, None]
    states = np.empty((len(x), size, x.shape[2]), np.float32)
    h, trace = np.zeros(states.shape[1:], np.float32), []
    for t in range(len(x)):
        own = u @ h
        gates = _sigmoid(driven[t, : 2 * size] + own[: 2 * size])
        update, reset = gates[:size], gates[size:]
        new = np.tanh(driven[t, 2 * size :] + reset * own[2 * size :])
        if keep:
            trace.append((h, own[2 * size :], update, reset, new))
        h = new + update * (h - new)
        states[t] = h
    return states, trace


def _read_back(grad: np.ndarray, x: np.ndarray, u: np.ndarray, trace: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of the weights w, u and b of one layer."""
    size = u.shape[1]
    carried = np.zeros(grad.shape[1:], np.float32)
    driven = np.empty((len(x), 3 * size, x.shape[2]), np.float32)
    du = np.zeros_like(u)
    for t in range(len(x) - 1, -1, -1):
        h, own, update, reset, new = trace[t]
        dh = grad[t] + carried
        dnew = dh * (1 - update) * (1 - new**2)
        dupdate = dh * (h - new) * update * (1 - update)
        dreset = dnew * own * reset * (1 - reset)
        driven[t] = np.concatenate((dupdate, dreset, dnew))
        through = np.concatenate((dupdate, dreset, dnew * reset))
        du += through @ h.T
        carried = dh * update + u.T @ through
    return np.einsum("tgb,tib->gi", driven, x, optimize=True), du, driven.sum((0, 2))


@dataclass
class WindowNetwork:
    parameters: Parameters

    @classmethod
    def fresh(cls, inputs: int, hidden: int, seed: int) -> WindowNetwork:
        random = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (random.normal(size=shape) / np.sqrt(shape[-1])).astype(np.float32)

        layer = {f"{k}{way}": v for way in "fb" for k, v in (("w", weights(3 * hidden, inputs)), ("u", weights(3 * hidden, hidden)), ("b", np.zeros(3 * hidden, np.float32)))}
        return cls(layer | {"attend": weights(2 * hidden), "out": weights(2 * hidden), "bias": np.zeros(1, np.float32)})

    def _forward(self, x: np.ndarray, keep: bool = False) -> tuple:
        p = self.parameters
        ahead, trace_f = _read(x, p["wf"], p["uf"], p["bf"], keep)
        behind, trace_b = _read(x[::-1], p["wb"], p["ub"], p["bb"], keep)
        states = np.concatenate((ahead, behind[::-1]), 1)
        scores = np.einsum("h,thb->tb", p["attend"], states, optimize=True)
        scores = np.exp(scores - scores.max(0))
        attention = scores / scores.sum(0)
        pooled = np.einsum("tb,thb->hb", attention, states, optimize=True)
        return p["out"] @ pooled + p["bias"], states, attention, pooled, trace_f, trace_b

    def logits(self, x: np.ndarray) -> np.ndarray:
        parts = [self._forward(x[:, :, at : at + _BATCH])[0] for at in range(0, x.shape[2], _BATCH)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def gradient(self, x: np.ndarray, y: np.ndarray) -> Parameters:
        """Gradient of the mean logistic loss."""
        p = self.parameters
        logit, states, attention, pooled, trace_f, trace_b = self._forward(x, keep=True)
        error = ((_sigmoid(logit) - y) / len(y)).astype(np.float32)
        dpooled = p["out"][:, None] * error
        weight = np.einsum("hb,thb->tb", dpooled, states, optimize=True)
        dscores = attention * (weight - (attention * weight).sum(0))
        dstates = attention[:, None] * dpooled + p["attend"][:, None] * dscores[:, None]
        size = p["uf"].shape[1]
        found = {"out": pooled @ error, "bias": error.sum(keepdims=True), "attend": np.einsum("tb,thb->h", dscores, states, optimize=True)}
        found["wf"], found["uf"], found["bf"] = _read_back(dstates[:, :size], x, p["uf"], trace_f)
        found["wb"], found["ub"], found["bb"] = _read_back(dstates[::-1, size:], x[::-1], p["ub"], trace_b)
        return found

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int, rate: float = 0.01, batch: int = 128, seed: int = 0) -> None:
        """Adam steps over shuffled batches, changing the parameters in place."""
        random = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        square = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        left = np.zeros(0, np.int64)
        for step in range(1, steps + 1):
            if not len(left):
                left = random.permutation(len(y))
            rows, left = left[:batch], left[batch:]
            for k, g in self.gradient(x[:, :, rows], y[rows]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g**2 - square[k])
                scale = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8
                self.parameters[k] -= (rate * mean[k] / (1 - 0.9**step) / scale).astype(np.float32)
