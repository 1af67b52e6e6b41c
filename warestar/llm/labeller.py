"""A bidirectional LSTM in numpy that labels the items of sequences."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Lstm:
    """One direction. Sequences are [step, sequence, feature]; steps beyond a sequence's end leave its state as it is."""

    def __init__(self, inputs: int, size: int, draw: np.random.Generator):
        self.w = (draw.normal(size=(inputs + size, 4 * size)) / np.sqrt(inputs + size)).astype(np.float32)
        self.b = np.zeros(4 * size, np.float32)
        self.b[size:2 * size] = 1  # remember at first
        self.size = size

    def forward(self, x: np.ndarray, inside: np.ndarray, keep: bool = False) -> np.ndarray:
        steps, n, inputs = x.shape
        h, c = np.zeros((2, n, self.size), np.float32)
        out = np.empty((steps, n, self.size), np.float32)
        given = x @ self.w[:inputs] + self.b
        self._kept = []
        for t in range(steps):
            gates = given[t] + h @ self.w[inputs:]
            i, f, o = np.split(_sigmoid(gates[:, :3 * self.size]), 3, 1)
            g = np.tanh(gates[:, 3 * self.size:])
            new = f * c + i * g
            held = np.tanh(new)
            m = inside[t][:, None]
            if keep:
                self._kept.append((h, c, i, f, o, g, held, m))
            h, c = np.where(m, o * held, h), np.where(m, new, c)
            out[t] = h
        return out

    def backward(self, x: np.ndarray, grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dw, db = np.zeros_like(self.w), np.zeros_like(self.b)
        dh, dc = np.zeros_like(grad[0]), np.zeros_like(grad[0])
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, held, m = self._kept[t]
            dh = dh + grad[t]
            own, dn = dh * m, dc * m + dh * m * o * (1 - held ** 2)
            gates = np.concatenate([dn * g * i * (1 - i), dn * c * f * (1 - f), own * held * o * (1 - o), dn * i * (1 - g ** 2)], 1)
            dw += np.concatenate([x[t], h], 1).T @ gates
            db += gates.sum(0)
            dh, dc = gates @ self.w[x.shape[2]:].T + dh * ~m, dn * f + dc * ~m
        return dw, db


class Labeller:
    """Reads a sequence from both ends and gives each item the probability of being wanted."""

    def __init__(self, inputs: int, size: int = 16, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.ahead, self.back = Lstm(inputs, size, draw), Lstm(inputs, size, draw)
        self.w = (draw.normal(size=2 * size + inputs) * 0.1).astype(np.float32)
        self.b = np.zeros(1, np.float32)

    @staticmethod
    def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(s) for s in sequences])
        x = np.zeros((int(lengths.max()), len(sequences), sequences[0].shape[1]), np.float32)
        for k, s in enumerate(sequences):
            x[:len(s), k] = s
        return x, np.arange(len(x))[:, None] < lengths

    def _read(self, x: np.ndarray, inside: np.ndarray, keep: bool = False) -> np.ndarray:
        return np.concatenate([self.ahead.forward(x, inside, keep), self.back.forward(x[::-1], inside[::-1], keep)[::-1], x], 2)

    def predict(self, sequences: list[np.ndarray], at_once: int = 1 << 14) -> list[np.ndarray]:
        """Probabilities for each sequence; sequences of like lengths are read together."""
        out: list = [np.zeros(0)] * len(sequences)
        order = [k for k in np.argsort([len(s) for s in sequences], kind="stable") if len(sequences[k])]
        while order:
            n = max(1, min(len(order), at_once // len(sequences[order[-1]])))
            own, order = order[-n:], order[:-n]
            x, inside = self._padded([sequences[k] for k in own])
            p = _sigmoid(self._read(x, inside) @ self.w + self.b)
            for j, k in enumerate(own):
                out[k] = p[:len(sequences[k]), j]
        return out

    def fit(self, sequences: list[np.ndarray], labels: list[np.ndarray], rounds: int = 6, batch: int = 32, rate: float = 0.01) -> Labeller:
        """Adam on the logistic loss."""
        weights = [self.ahead.w, self.ahead.b, self.back.w, self.back.b, self.w, self.b]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        draw, step, size = np.random.default_rng(5), 0, self.ahead.size
        for _ in range(rounds):
            order = draw.permutation(len(sequences))
            for start in range(0, len(order), batch):
                own = order[start:start + batch]
                x, inside = self._padded([sequences[k] for k in own])
                y, _ = self._padded([labels[k][:, None] for k in own])
                read = self._read(x, inside, keep=True)
                error = (_sigmoid(read @ self.w + self.b) - y[:, :, 0]) * inside / inside.sum()
                grad = error[:, :, None] * self.w[:2 * size]
                grads = [*self.ahead.backward(x, grad[:, :, :size]), *self.back.backward(x[::-1], grad[::-1, :, size:]),
                         np.tensordot(error, read, 2), error.sum(keepdims=True)[0]]
                step += 1
                for w, g, a, b in zip(weights, grads, first, second, strict=True):
                    a += 0.1 * (g - a)
                    b += 0.01 * (g * g - b)
                    w -= rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-8)
        return self
