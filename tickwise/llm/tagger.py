"""A character-level bidirectional LSTM with CRF transitions, in NumPy."""

from __future__ import annotations

import numpy as np

ALPHABET = 99
"""Character codes: padding, printable ASCII, white space, letters beyond ASCII, anything else."""


def encode(text: str, length: int) -> np.ndarray:
    """Character codes of ``text``, padded or cut to ``length``."""
    codes = np.zeros(length, np.int16)
    for i, c in enumerate(text[:length]):
        codes[i] = ord(c) - 31 if " " < c <= "~" else 96 if c.isspace() else 97 if c.isalpha() else 98
    return codes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Tagger:
    """Tags every character of fixed-length windows."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, tags
        make = lambda *shape, s=0.2: rng.normal(0, s, shape).astype(np.float32)
        self.p = {"in_f": make(ALPHABET, 4 * hidden), "in_b": make(ALPHABET, 4 * hidden), "re_f": make(hidden, 4 * hidden),
                  "re_b": make(hidden, 4 * hidden), "out": make(2 * hidden, tags), "bias": make(tags), "step": make(tags, tags)}

    def _pass(self, codes: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        n, length = codes.shape
        h, c = np.zeros((n, self.hidden), np.float32), np.zeros((n, self.hidden), np.float32)
        out = np.empty((length, n, self.hidden), np.float32)
        H = self.hidden
        for t in range(length) if way == "f" else range(length - 1, -1, -1):
            z = self.p[f"in_{way}"][codes[:, t]] + h @ self.p[f"re_{way}"]
            gates, new = _sigmoid(z[:, :3 * H]), np.tanh(z[:, 3 * H:])
            before_h, before_c = h, c
            c = gates[:, H:2 * H] * c + gates[:, :H] * new
            squashed = np.tanh(c)
            h = gates[:, 2 * H:] * squashed
            out[t] = h
            if keep is not None:
                keep.append((t, gates, new, before_h, before_c, squashed))
        return out

    def emissions(self, codes: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Tag scores, ``(length, windows, tags)``."""
        if keep is not None:
            keep |= {"f": [], "b": []}
        both = np.concatenate([self._pass(codes, w, None if keep is None else keep[w]) for w in "fb"], 2)
        if keep is not None:
            keep["both"] = both
        return both @ self.p["out"] + self.p["bias"]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (Viterbi)."""
        scores = self.emissions(codes)
        best, back = scores[0], []
        for s in scores[1:]:
            paths = best[:, :, None] + self.p["step"]
            back.append(paths.argmax(1))
            best = paths.max(1) + s
        path = [best.argmax(1)]
        for b in reversed(back):
            path.append(b[np.arange(len(b)), path[-1]])
        return np.stack(path[::-1], 1)

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood per window and its gradients."""
        keep: dict = {}
        scores = self.emissions(codes, keep)
        length, n, k = scores.shape
        top = scores.max(2, keepdims=True)
        emit, step = np.exp(scores - top), np.exp(self.p["step"])
        ahead, scale = np.empty_like(emit), np.empty((length, n, 1), np.float32)
        for t in range(length):
            a = emit[t] if t == 0 else (ahead[t - 1] @ step) * emit[t]
            scale[t] = a.sum(1, keepdims=True)
            ahead[t] = a / scale[t]
        behind, pairs = np.ones_like(emit), np.zeros((k, k), np.float32)
        for t in range(length - 1, 0, -1):
            later = emit[t] * behind[t] / scale[t]
            pairs += ahead[t - 1].T @ later * step
            behind[t - 1] = later @ step.T
        d = ahead * behind
        rows, gold = np.arange(n), tags.T
        loss = float((np.log(scale) + top).sum() - sum(scores[t, rows, gold[t]].sum() for t in range(length))
                     - self.p["step"][gold[:-1], gold[1:]].sum()) / n
        for t in range(length):
            d[t, rows, gold[t]] -= 1
        np.subtract.at(pairs, (gold[:-1], gold[1:]), 1)
        d /= n
        flat = d.reshape(-1, k)
        grads = {"step": pairs / n, "bias": flat.sum(0), "out": keep["both"].reshape(-1, 2 * self.hidden).T @ flat}
        d_both = d @ self.p["out"].T
        for w, part in (("f", d_both[:, :, :self.hidden]), ("b", d_both[:, :, self.hidden:])):
            grads |= self._back(codes, w, keep[w], part)
        return loss, grads

    def _back(self, codes: np.ndarray, way: str, kept: list, d_out: np.ndarray) -> dict[str, np.ndarray]:
        H, re = self.hidden, self.p[f"re_{way}"]
        d_re, steps = np.zeros_like(re), []
        dh, dc = np.zeros_like(d_out[0]), np.zeros_like(d_out[0])
        for t, gates, new, before_h, before_c, squashed in reversed(kept):
            dh = dh + d_out[t]
            i, f, o = gates[:, :H], gates[:, H:2 * H], gates[:, 2 * H:]
            dc = dc + dh * o * (1 - squashed * squashed)
            dz = np.concatenate((dc * new * i * (1 - i), dc * before_c * f * (1 - f), dh * squashed * o * (1 - o),
                                 dc * i * (1 - new * new)), 1)
            steps.append((codes[:, t], dz))
            d_re += before_h.T @ dz
            dh, dc = dz @ re.T, dc * f
        read = np.concatenate([c for c, _ in steps]) == np.arange(ALPHABET)[:, None]
        return {f"in_{way}": read.astype(d_re.dtype) @ np.concatenate([dz for _, dz in steps]), f"re_{way}": d_re}

    def train(self, codes: np.ndarray, tags: np.ndarray, steps: int = 150, batch: int = 64, rate: float = 0.02, seed: int = 0) -> None:
        """Adam on random batches, with a rate that falls to a tenth."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            at = rng.integers(len(codes), size=batch)
            _, grads = self.gradients(codes[at], tags[at])
            norm = max(1.0, np.sqrt(sum(float((g * g).sum()) for g in grads.values())) / 5)
            for k, g in grads.items():
                g = g / norm
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.p[k] = (self.p[k] - rate * 10 ** (-step / steps) * first[k] / (1 - 0.9 ** step)
                             / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
