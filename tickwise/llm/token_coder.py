"""A range coder for token ids whose model mixes order-0 to order-2 predictions.

A block's ids are dealt to parallel lanes.  All lanes share one adaptive model and advance together,
so each step of the coder is a handful of array operations.  For every id the model says which id
followed the last two, which followed the last one, and how often each id has occurred so far.  A
first symbol tells which of these predictions holds, with chances learnt for each pair of
confidences; only an id that neither predicts costs a second one, from the order-0 counts.
"""

from __future__ import annotations

import zlib

import numpy as np

LANES = 4096
_HASH = 1 << 16
_BITS = 20
_WORD = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)
_U = np.uint64
_TRUST = np.array([0, 0, 1, 2, 1, 2, 3, 3], np.int8)
"""The next confidence in a guess after a wrong (first four) or right one, by the confidence so far."""


class _Model:
    """Predictions and their chances; encoder and decoder keep equal copies."""

    def __init__(self, vocabulary: int, lanes: int):
        self.size = vocabulary
        # small numbers, so that the tables stay in a processor's cache
        self.next1, self.next2 = np.zeros(vocabulary, np.int32), np.zeros(_HASH, np.int32)
        self.sure1, self.sure2 = np.zeros(vocabulary, np.int8), np.zeros(_HASH, np.int8)
        self.hits = np.tile(np.array([1, 1, 6]), (16, 1)).astype(np.int64)
        self.counts = np.zeros(vocabulary, np.int64)
        self.unread: list[np.ndarray] = []
        self.last, self.before = np.zeros(lanes, np.int32), np.zeros(lanes, np.int32)
        self.step = 0
        self._recount()

    def _recount(self) -> None:
        for ids in self.unread:
            self.counts += np.bincount(ids, minlength=self.size)
        self.unread = []
        spare = (1 << _BITS) - self.size
        self.width = (1 + self.counts * spare // max(int(self.counts.sum()), 1)).astype(np.int32)
        self.width[int(np.argmax(self.width))] += (1 << _BITS) - int(self.width.sum())
        self.start = np.cumsum(self.width, dtype=np.int32) - self.width
        self.table = None

    def predict(self) -> None:
        self.slot = (self.last * 40503 + self.before * 65599) & (_HASH - 1)
        self.guess2, self.guess1 = self.next2[self.slot], self.next1[self.last]
        self.context = self.sure2[self.slot] * 4 + self.sure1[self.last]
        chance = 1 + self.hits * ((1 << _BITS) - 3) // self.hits.sum(1, keepdims=True)
        chance[:, 2] += (1 << _BITS) - chance.sum(1)
        self.chance, self.chance_start = chance.ravel(), (np.cumsum(chance, 1) - chance).ravel()
        self.row = self.context * 3

    def literal(self, at: np.ndarray) -> np.ndarray:
        """Ids at positions of the order-0 range."""
        if self.table is None:
            self.table = np.repeat(np.arange(self.size, dtype=np.int32), self.width)
        return self.table[at]

    def update(self, ids: np.ndarray, kind: np.ndarray) -> None:
        self.hits += np.bincount(self.row + kind, minlength=48).reshape(16, 3)
        for at, guess, following, sure in ((self.slot, self.guess2, self.next2, self.sure2), (self.last, self.guess1, self.next1, self.sure1)):
            right, trust = guess == ids, sure[at]
            following[at] = np.where(trust == 0, ids, guess)
            sure[at] = _TRUST[trust + 4 * right]
        self.before, self.last = self.last, ids
        self.unread.append(ids)
        self.step += 1
        if self.step & (self.step - 1) == 0 or self.step % 64 == 0:
            self._recount()


def encode_block(ids: np.ndarray, vocabulary: int = 1 << 16) -> bytes:
    """Code ids below ``vocabulary`` (at most 2**19); the model starts afresh."""
    lanes = int(np.clip(len(ids) // 64, 1, LANES))
    steps = -(-len(ids) // lanes)
    grid = np.zeros(lanes * steps, np.int32)
    grid[:len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model, low, wide = _Model(vocabulary, lanes), np.zeros(lanes, _U), np.full(lanes, 0xFFFFFFFFFFFFFFFF, _U)
    words: list[tuple[np.ndarray, np.ndarray]] = []

    def put(who, start: np.ndarray, width: np.ndarray) -> None:
        part = wide[who] >> _U(_BITS)
        a, r = low[who] + part * start.astype(_U), part * width.astype(_U)
        out = np.flatnonzero(((a ^ (a + (r - _U(1)))) <= _LOW) | (r <= _LOW))
        if len(out):
            b = a[out]
            r[out] = np.where((b ^ (b + (r[out] - _U(1)))) <= _LOW, r[out], (~b + _U(1)) & _LOW) << _WORD
            words.append((out if isinstance(who, slice) else who[out], (b >> _WORD).astype("<u4")))
            a[out] = b << _WORD
        low[who], wide[who] = a, r

    for t in range(steps):
        model.predict()
        now = grid[t]
        kind = np.where(now == model.guess2, 0, np.where(now == model.guess1, 1, 2))
        put(slice(None), model.chance_start[model.row + kind], model.chance[model.row + kind])
        rare = np.flatnonzero(kind == 2)
        if len(rare):
            put(rare, model.start[now[rare]], model.width[now[rare]])
        model.update(now, kind)
    everyone = np.arange(lanes)
    words += [(everyone, (low >> _WORD).astype("<u4")), (everyone, (low & _LOW).astype("<u4"))]
    who, what = np.concatenate([w for w, _ in words]), np.concatenate([w for _, w in words])
    body = what[np.argsort(who, kind="stable")].tobytes()
    head = np.array([len(ids), vocabulary, lanes], "<u4").tobytes() + np.bincount(who, minlength=lanes).astype("<u4").tobytes()
    return zlib.crc32(head + body).to_bytes(4, "little") + head + body


def decode_block(data: bytes) -> np.ndarray:
    """The ids of a coded block; raises ``ValueError`` if its checksum doesn't match."""
    if len(data) < 16 or zlib.crc32(data[4:]) != int.from_bytes(data[:4], "little"):
        raise ValueError("damaged token block")
    size, vocabulary, lanes = np.frombuffer(data, "<u4", 3, 4).tolist()
    counts = np.frombuffer(data, "<u4", lanes, 16).astype(np.int64)
    words = np.append(np.frombuffer(data, "<u4", offset=16 + 4 * lanes), 0).astype(_U)
    at = np.cumsum(counts) - counts
    code = (words[at] << _WORD) | words[at + 1]
    at += 2
    steps = -(-size // lanes)
    grid = np.zeros((steps, lanes), np.int32)
    model, low, wide = _Model(vocabulary, lanes), np.zeros(lanes, _U), np.full(lanes, 0xFFFFFFFFFFFFFFFF, _U)

    def position(who) -> np.ndarray:
        return np.minimum((code[who] - low[who]) // (wide[who] >> _U(_BITS)), _U((1 << _BITS) - 1)).astype(np.int64)

    def take(who, start: np.ndarray, width: np.ndarray) -> None:
        part = wide[who] >> _U(_BITS)
        a, r, c = low[who] + part * start.astype(_U), part * width.astype(_U), code[who]
        out = np.flatnonzero(((a ^ (a + (r - _U(1)))) <= _LOW) | (r <= _LOW))
        if len(out):
            b = a[out]
            r[out] = np.where((b ^ (b + (r[out] - _U(1)))) <= _LOW, r[out], (~b + _U(1)) & _LOW) << _WORD
            lane = out if isinstance(who, slice) else who[out]
            c[out] = (c[out] << _WORD) | words[np.minimum(at[lane], len(words) - 1)]
            at[lane] += 1
            a[out] = b << _WORD
        low[who], wide[who], code[who] = a, r, c

    for t in range(steps):
        model.predict()
        where = position(slice(None))
        kind = (where >= model.chance_start[model.row + 1]).astype(np.int64) + (where >= model.chance_start[model.row + 2])
        take(slice(None), model.chance_start[model.row + kind], model.chance[model.row + kind])
        now = np.where(kind == 0, model.guess2, model.guess1)
        rare = np.flatnonzero(kind == 2)
        if len(rare):
            now[rare] = model.literal(position(rare))
            take(rare, model.start[now[rare]], model.width[now[rare]])
        grid[t] = now
        model.update(now, kind)
    return grid.T.ravel()[:size].astype(np.uint32)
