"""A character tagger in numpy: a bidirectional LSTM whose scores a CRF turns into tag sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WINDOW, STRIDE = 64, 32
SYMBOLS = 132  # ASCII, then: padding, other lower-case letters, other letters, anything else
PADDING = 128
DECODED = 1 << 16  # characters decoded together


def symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    for i in np.flatnonzero(codes > 127):
        codes[i] = 129 if text[i].islower() else 130 if text[i].isalpha() else 131
    return codes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _run(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list]:
    """An LSTM over x (time, batch, inputs): its outputs, and what its gradient needs."""
    size = len(b) // 4
    inputs = x @ w[:x.shape[2]] + b
    h = c = np.zeros((x.shape[1], size), x.dtype)
    outputs, states = np.zeros((*x.shape[:2], size), x.dtype), []
    for t in range(len(x)):
        gates = inputs[t] + h @ w[x.shape[2]:]
        sig = _sigmoid(gates[:, :3 * size])
        new = np.tanh(gates[:, 3 * size:])
        before, hidden = c, h
        c = sig[:, size:2 * size] * c + sig[:, :size] * new
        squashed = np.tanh(c)
        h = outputs[t] = sig[:, 2 * size:] * squashed
        states.append((sig, new, before, hidden, squashed))
    return outputs, states


def _run_gradient(x: np.ndarray, w: np.ndarray, states: list, d_out: np.ndarray) -> tuple[np.ndarray, ...]:
    size, d_gates = d_out.shape[2], []
    dh = dc = 0
    for t in range(len(x) - 1, -1, -1):
        sig, new, before, _, squashed = states[t]
        keep, forget, out = sig[:, :size], sig[:, size:2 * size], sig[:, 2 * size:]
        dh = dh + d_out[t]
        dc = dc + dh * out * (1 - squashed ** 2)
        d_sig = np.concatenate([dc * new, dc * before, dh * squashed], axis=1) * sig * (1 - sig)
        d = np.concatenate([d_sig, dc * keep * (1 - new ** 2)], axis=1)
        d_gates.append(d)
        dh, dc = d @ w[x.shape[2]:].T, dc * forget
    d = np.array(d_gates[::-1])
    hidden = np.array([s[3] for s in states])
    dw = np.concatenate([np.einsum("tbi,tbg->ig", x, d, optimize=True), np.einsum("tbh,tbg->hg", hidden, d, optimize=True)])
    return d @ w[:x.shape[2]].T, dw, d.sum(axis=(0, 1))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class Tagger:
    """Parameters by name; ``scores`` and ``best_tags`` are all that finding spans needs."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, tags: int, size: int = 16, seed: int = 5) -> Tagger:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        bias = np.zeros(4 * size, np.float32)
        bias[size:2 * size] = 1
        return cls({"symbol": draw(SYMBOLS, size) * 4, "ahead": draw(2 * size, 4 * size), "ahead_bias": bias,
                    "back": draw(2 * size, 4 * size), "back_bias": bias.copy(), "out": draw(2 * size, tags),
                    "out_bias": np.zeros(tags, np.float32), "follow": np.zeros((tags, tags), np.float32)})

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        w = self.weights
        vectors = w["symbol"][x.T]
        ahead, ahead_states = _run(vectors, w["ahead"], w["ahead_bias"])
        back, back_states = _run(vectors[::-1], w["back"], w["back_bias"])
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return both @ w["out"] + w["out_bias"], (vectors, both, ahead_states, back_states)

    def loss_and_gradient(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the windows' tags, x and tags being (batch, time)."""
        w, (steps, batch) = self.weights, x.T.shape
        emit, (vectors, both, ahead_states, back_states) = self._forward(x)
        upto, after = np.zeros_like(emit), np.zeros_like(emit)
        upto[0] = emit[0]
        for t in range(1, steps):
            upto[t] = emit[t] + _log_sum(upto[t - 1][:, :, None] + w["follow"], 1)
        for t in range(steps - 2, -1, -1):
            after[t] = _log_sum((emit[t + 1] + after[t + 1])[:, None, :] + w["follow"], 2)
        total = _log_sum(upto[-1], 1)
        d_emit = np.exp(upto + after - total[:, None])
        pairs = np.exp(upto[:-1, :, :, None] + w["follow"] + (emit[1:] + after[1:])[:, :, None, :] - total[:, None, None])
        d_follow = pairs.sum(axis=(0, 1))
        t, b, y = np.arange(steps)[:, None], np.arange(batch), tags.T
        right = emit[t, b, y].sum() + w["follow"][y[:-1], y[1:]].sum()
        d_emit[t, b, y] -= 1
        np.add.at(d_follow, (y[:-1], y[1:]), -1)
        d_both = d_emit @ w["out"].T
        size = d_both.shape[2] // 2
        dx, d_ahead, d_ahead_bias = _run_gradient(vectors, w["ahead"], ahead_states, d_both[:, :, :size])
        dx_back, d_back, d_back_bias = _run_gradient(vectors[::-1], w["back"], back_states, d_both[::-1, :, size:])
        d_symbol = np.zeros_like(w["symbol"])
        np.add.at(d_symbol, x.T, dx + dx_back[::-1])
        found = {"symbol": d_symbol, "ahead": d_ahead, "ahead_bias": d_ahead_bias, "back": d_back,
                 "back_bias": d_back_bias, "out": np.einsum("tbh,tbk->hk", both, d_emit, optimize=True),
                 "out_bias": d_emit.sum(axis=(0, 1)), "follow": d_follow}
        return float(total.sum() - right) / batch, {k: g / batch for k, g in found.items()}

    def fit(self, x: np.ndarray, tags: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.01) -> Tagger:
        """Adam over shuffled batches; the same data give the same model."""
        rng, step = np.random.default_rng(6), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for start in range(0, len(x), batch):
                rows, step = order[start:start + batch], step + 1
                for k, g in self.loss_and_gradient(x[rows], tags[rows])[1].items():
                    g = np.clip(g, -5, 5)
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.weights[k] -= (rate * (mean[k] / (1 - 0.9 ** step))
                                        / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return self

    def scores(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's tag scores, (characters, tags).

        Texts are scored in windows that overlap by half.  Where two meet, the one in which
        a character is further from the edge weighs more.
        """
        cut, where = [], []
        for i, text in enumerate(texts):
            codes = symbols(text)
            for start in range(-STRIDE, max(1, len(codes)), STRIDE):
                window = np.full(WINDOW, PADDING)
                part = codes[max(0, start):start + WINDOW]
                window[max(0, -start):max(0, -start) + len(part)] = part
                cut.append(window)
                where.append((i, start))
        weight = np.minimum(np.arange(WINDOW) + 1, WINDOW - np.arange(WINDOW))[:, None] / (STRIDE + 1)
        sums = [np.zeros((len(text), self.weights["out"].shape[1])) for text in texts]
        for first in range(0, len(cut), 512):
            emit = self._forward(np.array(cut[first:first + 512]))[0].transpose(1, 0, 2)
            for (i, start), scored in zip(where[first:first + 512], emit * weight):
                a, b = max(0, start), min(len(sums[i]), start + WINDOW)
                sums[i][a:b] += scored[a - start:b - start]
        return sums

    @staticmethod
    def _groups(order: list[int], lengths: list[int]) -> Iterator[list[int]]:
        """``order``, by rising length, in groups that take at most DECODED characters when filled up to the longest."""
        rows: list[int] = []
        for i in order:
            if rows and (len(rows) + 1) * lengths[i] > DECODED:
                yield rows
                rows = []
            rows.append(i)
        if rows:
            yield rows

    def best_tags(self, texts: list[str]) -> list[np.ndarray]:
        """The likeliest tag sequence of each whole text, decoded over all its windows at once."""
        found = [np.zeros(len(text), np.int64) for text in texts]
        order = sorted((i for i in range(len(texts)) if texts[i]), key=lambda i: len(texts[i]))
        for rows in self._groups(order, [len(text) for text in texts]):
            scores = self.scores([texts[i] for i in rows])
            longest, tags = len(scores[-1]), scores[-1].shape[1]
            emit = np.zeros((longest, len(rows), tags))
            emit[:, :, 1:] = -1e9  # past its end a text is outside of any span
            for k, s in enumerate(scores):
                emit[:len(s), k] = s
            value, came = emit[0], np.zeros(emit.shape, np.int8)
            for t in range(1, longest):
                options = value[:, :, None] + self.weights["follow"]
                came[t] = options.argmax(axis=1)
                value = options.max(axis=1) + emit[t]
            tag, path = value.argmax(axis=1), np.zeros((longest, len(rows)), np.int64)
            for t in range(longest - 1, -1, -1):
                path[t] = tag
                tag = came[t][np.arange(len(rows)), tag]
            for k, i in enumerate(rows):
                found[i] = path[:len(texts[i]), k]
        return found
