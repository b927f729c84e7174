"""Range coder for blocks of token ids with adaptive context mixing.

Every block is coded from an empty model, so blocks are independent; that
lets numpy code many of them side by side, one id of each per step.  Three
predictors work on an id: the one that last followed the two ids before it
(order 2), the one that last followed the id before it (order 1), and the
frequencies in the block so far (order 0).  Their weights are learned from
how often each was right, apart for each state of agreement between the first
two.  The mixed distribution drives a carry-less 64-bit range coder that emits
16-bit words.

Ids are coded as their places in a list of the ids used, most frequent first,
so they can be any 32-bit numbers.  Order 0 counts each of the first 128
places on its own.  Later ones are counted in groups, four for each doubling of
the place, because neighbours in the list are about equally frequent.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 4096
SLOTS = 2048
REFRESH = 128
_BITS = 14  # of the order-0 frequencies' sum
_U = np.uint64
_OCTAVES = np.repeat(np.arange(7, 39), 4)
#: Place at which each group starts, and the number of bits that tell its places apart.
_STARTS = np.concatenate([np.arange(128), (1 << _OCTAVES) + np.tile(np.arange(4), 32) * (1 << _OCTAVES - 2)])
_WIDTHS = np.concatenate([np.zeros(128, np.int64), _OCTAVES - 2])
_SEEN = 32  # what one id adds to its group, where the first guess for all groups adds up to several hundred
_TOP, _LOW = _U(1 << 48), _U(1 << 40)


class _Mixer:
    """The model of every lane: predictions for the next id, and what the last one taught."""

    def __init__(self, lanes: int, distinct: int):
        self.row = np.arange(lanes)
        self.follow = np.full((2, lanes * SLOTS), -1, np.int32)
        self.weights = np.ones((lanes * 4, 3), np.int64)
        guess = np.where(_STARTS < distinct, (64 << _WIDTHS) // (_STARTS + 4), 0)  # falls with the place, as words do
        self.groups, self.guessed = np.tile(guess, (lanes, 1)), max(int(guess.sum()), 1)
        self.sums = np.zeros((lanes, 257), np.int64)
        self.last = np.zeros((2, lanes), np.int64)
        self.step = 0

    def predict(self, n: int) -> None:
        if self.step % REFRESH == 0:
            share = self.groups * ((1 << _BITS) - 256) // (self.guessed + _SEEN * self.step) + 1
            np.cumsum(share, axis=1, out=self.sums[:, 1:])
            self.sums[:, 256] = 1 << _BITS
        one, two = self.last[0, :n], self.last[1, :n]
        at = self.row[:n] * SLOTS
        self.slots = at + (one * 40503 & 0xFFFF) // (65536 // SLOTS), at + ((one * 40503 + two * 30011) * 25173 >> 7) % SLOTS
        self.first, self.second = self.follow[0][self.slots[0]], self.follow[1][self.slots[1]]
        state = (self.second >= 0).astype(np.int64) * 2 + (self.first >= 0)
        state[(state == 3) & (self.first == self.second)] = 2
        self.state = self.row[:n] * 4 + state
        w = self.weights[self.state]
        self.bounds = np.stack([np.zeros(n, np.int64), w[:, 0], w[:, 0] + w[:, 1], w.sum(1)])

    def learn(self, ids: np.ndarray, group: np.ndarray, source: np.ndarray) -> None:
        n = len(ids)
        self.weights[self.state, source] += 1
        self.groups[self.row[:n], group] += _SEEN
        self.follow[0][self.slots[0]] = ids
        self.follow[1][self.slots[1]] = ids
        self.last[1, :n] = self.last[0, :n]
        self.last[0, :n] = ids
        self.step += 1


class _Range:
    """Interval of every lane; ``shift`` moves its settled 16-bit words out."""

    def __init__(self, lanes: int):
        self.low, self.width = np.zeros(lanes, _U), np.full(lanes, np.iinfo(_U).max, _U)

    def narrow(self, n: int, unit: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        self.low[:n] += unit * start.astype(_U)
        self.width[:n] = unit * size.astype(_U)

    def shift(self, n: int, move) -> None:
        lanes = np.arange(n)
        while True:
            low, width = self.low[lanes], self.width[lanes]
            settled = (low ^ (low + width)) < _TOP
            due = settled | (width < _LOW)
            if not due.any():
                return
            lanes, low, width, settled = lanes[due], low[due], width[due], settled[due]
            width = np.where(settled, width, (~low + _U(1)) & (_LOW - _U(1)))
            move(lanes, low >> _U(48))
            self.low[lanes], self.width[lanes] = low << _U(16), width << _U(16)


def _sizes(total: int) -> list[int]:
    return [min(BLOCK, total - i) for i in range(0, total, BLOCK)]


def _group_of(places: np.ndarray) -> np.ndarray:
    return np.searchsorted(_STARTS, places, side="right") - 1


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all blocks back to back, words per block, each block's checksum, and the ids used, most frequent first."""
    distinct, counts = np.unique(ids, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    sizes = _sizes(len(ids))
    lanes = len(sizes)
    table = np.zeros(lanes * BLOCK, np.int64)
    table[: len(ids)] = place[np.searchsorted(distinct, ids)]
    table = np.ascontiguousarray(table.reshape(lanes, BLOCK).T)
    out, used = np.zeros((lanes, 2 * BLOCK + 8), np.uint16), np.zeros(lanes, np.int64)
    groups = _group_of(np.arange(max(len(distinct), 1)))
    mixer, coder = _Mixer(lanes, len(distinct)), _Range(lanes)

    def move(at: np.ndarray, words: np.ndarray) -> None:
        out[at, used[at]] = words
        used[at] += 1

    for step in range(max(sizes, default=0)):
        n = lanes - (step >= sizes[-1])  # only the last block can be shorter
        now = table[step, :n]
        mixer.predict(n)
        source = np.where(now == mixer.second, 2, (now == mixer.first).astype(np.int64))
        rows, bounds = mixer.row[:n], mixer.bounds
        start = bounds[source, rows]
        coder.narrow(n, coder.width[:n] // bounds[3].astype(_U), start, bounds[source + 1, rows] - start)
        plain, group = source == 0, groups[now]
        start = mixer.sums[rows, group]
        size = np.where(plain, mixer.sums[rows, group + 1] - start, 1 << _BITS)
        coder.narrow(n, coder.width[:n] >> _U(_BITS), np.where(plain, start, 0), size)
        coder.shift(n, move)
        width = np.where(plain, _WIDTHS[group], 0)
        coder.narrow(n, coder.width[:n] >> width.astype(_U), np.where(plain, now - _STARTS[group], 0), np.ones(n, np.int64))
        mixer.learn(now, group, source)
        coder.shift(n, move)
    for _ in range(4):
        move(np.arange(lanes), coder.low >> _U(48))
        coder.low <<= _U(16)
    words = out[np.arange(out.shape[1]) < used[:, None]]
    return words, used.astype(np.uint32), _checksums(ids), distinct[order].astype(np.uint32)


def _checksums(ids: np.ndarray) -> np.ndarray:
    data = np.ascontiguousarray(ids, "<u4")
    return np.array([zlib.crc32(data[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)], np.uint32)


def decode(words: np.ndarray, used: np.ndarray, checksums: np.ndarray, distinct: np.ndarray, total: int) -> np.ndarray:
    """The ids again; a block that fails its checksum raises an error."""
    sizes = _sizes(total)
    lanes = len(sizes)
    at = np.cumsum(used, dtype=np.int64) - used
    words = np.concatenate([words, np.zeros(8, np.uint16)]).astype(_U)
    code = np.zeros(lanes, _U)
    for _ in range(4 if lanes else 0):
        code = code << _U(16) | words[at]
        at += 1
    table = np.zeros((BLOCK, lanes), np.int64)
    mixer, coder = _Mixer(lanes, len(distinct)), _Range(lanes)

    def move(lane: np.ndarray, _: np.ndarray) -> None:
        code[lane] = code[lane] << _U(16) | words[np.minimum(at[lane], len(words) - 1)]
        at[lane] += 1

    for step in range(max(sizes, default=0)):
        n = lanes - (step >= sizes[-1])
        mixer.predict(n)
        rows, bounds = mixer.row[:n], mixer.bounds
        unit = coder.width[:n] // bounds[3].astype(_U)
        value = ((code[:n] - coder.low[:n]) // unit).astype(np.int64)
        source = (value >= bounds[1]).astype(np.int64) + (value >= bounds[2])
        start = bounds[source, rows]
        coder.narrow(n, unit, start, bounds[source + 1, rows] - start)
        plain = source == 0
        unit = coder.width[:n] >> _U(_BITS)
        value = ((code[:n] - coder.low[:n]) // unit).astype(np.int64)
        group = np.zeros(n, np.int64)
        for half in (128, 64, 32, 16, 8, 4, 2, 1):
            group += half * (mixer.sums[rows, group + half] <= value)
        start = mixer.sums[rows, group]
        coder.narrow(n, unit, np.where(plain, start, 0), np.where(plain, mixer.sums[rows, group + 1] - start, 1 << _BITS))
        coder.shift(n, move)
        unit = coder.width[:n] >> np.where(plain, _WIDTHS[group], 0).astype(_U)
        value = np.where(plain, ((code[:n] - coder.low[:n]) // unit).astype(np.int64), 0)
        coder.narrow(n, unit, value, np.ones(n, np.int64))
        now = np.where(plain, _STARTS[group] + value, np.where(source == 2, mixer.second, mixer.first))
        table[step, :n] = now
        mixer.learn(now, _group_of(now), source)
        coder.shift(n, move)
    places = np.ascontiguousarray(table.T).reshape(-1)[:total]
    ids = distinct[np.clip(places, 0, len(distinct) - 1)].astype(np.uint32)  # only a damaged block names places beyond the list
    bad = np.flatnonzero(_checksums(ids) != checksums)
    if len(bad):
        raise ValueError(f"block {bad[0]} is damaged: its checksum does not match")
    return ids
