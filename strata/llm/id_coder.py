"""Adaptive context-mixing range coder for token ids.

Ids are cut into blocks that are coded on their own: each starts with an empty
model and carries a checksum, so any block can be read without the others. All
blocks of a segment are worked on side by side, one id of each at a time, as
numpy arrays.

For every id the model mixes four sources of prediction. Order 2 names the id
that last followed the two before it, order 1 the id that last followed the one
before, order 0 spreads over the block's ids so far by frequency, and the last
one spreads evenly over all ids. How much of the coding range each gets is
learned from how often it has been right, apart for the cases that orders 1 and
2 know the context or not.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 1024
MAX_ID = 65_535

_SLOTS = 1024           # remembered contexts of each order and block
_SHARE_BITS = 16        # precision of the sources' shares
_SPREAD_BITS = 14       # precision inside a source
_TOTAL_BITS = np.uint64(_SHARE_BITS + _SPREAD_BITS)
_LEAST = np.uint64(1 << 44)   # a range below this sends out its top 16 bits
_TOP = np.uint64(1 << 48)
_WORD = np.uint64(16)
_U = np.uint64
_FIRST_HISTORY, _LAST_HISTORY = 64, 1 << _SPREAD_BITS
_RESHARE_EVERY = 32


class _Model:
    """Predictions for the next id of each of ``n`` blocks."""

    def __init__(self, n: int):
        self.row = np.arange(n)
        self.base, self.first_case = self.row * _SLOTS, self.row * 4
        self.after_one = np.full(n * _SLOTS, -1, np.int32)
        self.after_two = np.full(n * _SLOTS, -1, np.int32)
        self.last = np.zeros(n, np.int64)
        self.before = np.zeros(n, np.int64)
        self.hits = np.ones(n * 16, np.int64)
        self.places = None
        self.history = 0
        self.step = 0

    def prepare(self, seen: np.ndarray) -> None:
        """Predictions for the next step; ``seen`` holds the ids of all steps before."""
        t = self.step
        if _FIRST_HISTORY <= t <= _LAST_HISTORY and t & (t - 1) == 0:
            self._sort_history(seen[:, :t])
        if t % _RESHARE_EVERY == 0 or t == self.history:
            self._share()
        mixed = self.last * 40_503
        self.slot_one = self.base + (mixed >> 4 & _SLOTS - 1)
        self.slot_two = self.base + (mixed + self.before * 30_011 >> 3 & _SLOTS - 1)
        self.one = self.after_one.take(self.slot_one)
        self.two = self.after_two.take(self.slot_two)
        self.case = self.first_case + (self.two >= 0) * 2 + (self.one >= 0)

    def _sort_history(self, ids: np.ndarray) -> None:
        n, t = ids.shape
        self.history = t
        symbols = np.sort(ids, axis=1)
        new = np.ones((n, t), bool)
        new[:, 1:] = symbols[:, 1:] != symbols[:, :-1]
        begins = np.flatnonzero(new.ravel())
        sizes = np.diff(np.r_[begins, n * t])
        # id, first place and count in one number, which takes one look-up
        self.places = symbols.ravel() << 32 | np.repeat(begins % t << 16 | sizes, sizes)

    def _share(self) -> None:
        """Bounds of the sources' shares, for each case of known contexts."""
        weight = self.hits.reshape(-1, 4).copy()
        case = np.arange(len(weight)) % 4
        weight[case < 2, 0] = 0
        weight[case % 2 == 0, 1] = 0
        if not self.history:
            weight[:, 2] = 0
        room = (1 << _SHARE_BITS) - 64
        share = weight * room // weight.sum(1, keepdims=True)
        share[weight > 0] += 8
        share[:, 3] += (1 << _SHARE_BITS) - share.sum(1)
        ends = np.cumsum(share, axis=1)
        self.low, self.share = (ends - share).ravel(), share.ravel()
        self.ends = np.ascontiguousarray(ends.T[:3])

    def update(self, ids: np.ndarray, source: np.ndarray) -> None:
        self.hits[self.case * 4 + source] += 1
        self.after_one[self.slot_one] = ids
        self.after_two[self.slot_two] = ids
        self.before, self.last = self.last, ids
        self.step += 1

    def interval(self, ids: np.ndarray, left: np.ndarray, count: np.ndarray):
        """Source, start and size of the coding interval of each id; left and count: its place in the history."""
        source = np.where(self.two == ids, 0, np.where(self.one == ids, 1, np.where(count > 0, 2, 3)))
        at = self.case * 4 + source
        share = self.share.take(at)
        start, size = self.low.take(at) << _SPREAD_BITS, share << _SPREAD_BITS
        old = source == 2
        if old.any():
            unit = share[old] << _SPREAD_BITS - (self.history.bit_length() - 1)
            start[old] += unit * left[old]
            size[old] = unit * count[old]
        new = source == 3
        if new.any():
            begin = share[new] * ids[new] >> 2
            start[new] += begin
            size[new] = (share[new] * (ids[new] + 1) >> 2) - begin
        return source, start, size

    def find(self, value: np.ndarray):
        """The id, source, start and size whose coding interval holds ``value``."""
        part, first, second, third = value >> _SPREAD_BITS, *self.ends.take(self.case, axis=1)
        source = (part >= first).astype(np.int64) + (part >= second) + (part >= third)
        at = self.case * 4 + source
        share = self.share.take(at)
        start, size = self.low.take(at) << _SPREAD_BITS, share << _SPREAD_BITS
        ids = np.where(source == 0, self.two, self.one).astype(np.int64)
        rest = value - start
        old = np.flatnonzero(source == 2)
        if len(old):
            unit = share[old] << _SPREAD_BITS - (self.history.bit_length() - 1)
            place = self.places.take(old * self.history + rest[old] // unit)
            ids[old] = place >> 32
            start[old] += unit * (place >> 16 & 0xFFFF)
            size[old] = unit * (place & 0xFFFF)
        new = np.flatnonzero(source == 3)
        if len(new):
            ids[new] = (rest[new] * 4 + 3) // share[new]
            begin = share[new] * ids[new] >> 2
            start[new] += begin
            size[new] = (share[new] * (ids[new] + 1) >> 2) - begin
        return ids, source, start, size


def _history_places(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each id, its first place and its count in the sorted history that the model has by then."""
    n, steps = ids.shape
    left, count = np.zeros((n, steps), np.int32), np.zeros((n, steps), np.int32)
    t = _FIRST_HISTORY
    while t < steps and t <= _LAST_HISTORY:
        end = steps if t == _LAST_HISTORY else min(2 * t, steps)
        for row in range(n):
            history = np.sort(ids[row, :t])
            wanted = ids[row, t:end]
            left[row, t:end] = history.searchsorted(wanted, "left")
            count[row, t:end] = history.searchsorted(wanted, "right") - left[row, t:end]
        t *= 2
    return left, count


def _overflowing(low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Blocks whose range has become small; where it crosses a word's bound it is cut there."""
    small = np.flatnonzero(size < _LEAST)
    if len(small):
        crosses = small[(low[small] ^ (low[small] + size[small])) >= _TOP]
        size[crosses] = np.minimum(size[crosses], (~low[crosses] + _U(1)) & (_TOP - _U(1)))
    return small


def encode(ids: np.ndarray) -> tuple[bytes, list[int], list[int]]:
    """Coded blocks of ``ids``, end to end, with the size in bytes and the CRC-32 of each.

    The checksum covers a block's ids as little-endian 32-bit integers.
    """
    total = len(ids)
    if not total:
        return b"", [], []
    if int(ids.max()) > MAX_ID:
        raise ValueError(f"ids above {MAX_ID} can't be coded")
    steps = min(BLOCK_IDS, total)
    n = -(-total // steps)
    table = np.zeros(n * steps, np.int64)
    table[:total] = ids
    table = table.reshape(n, steps)
    left, count = _history_places(table)
    by_step = np.ascontiguousarray(table.T)
    left, count = np.ascontiguousarray(left.T), np.ascontiguousarray(count.T)
    model = _Model(n)
    low, size = np.zeros(n, _U), np.full(n, ~_U(0))
    out, used = np.zeros((n, 3 * steps + 8), np.uint16), np.zeros(n, np.int64)
    for t in range(steps):
        model.prepare(table)
        source, start, width = model.interval(by_step[t], left[t], count[t])
        unit = size >> _TOTAL_BITS
        low += unit * start.astype(_U)
        size = unit * width.astype(_U)
        while len(small := _overflowing(low, size)):
            out[small, used[small]] = low[small] >> _U(48)
            used[small] += 1
            low[small] <<= _WORD
            size[small] <<= _WORD
        model.update(by_step[t], source)
    for shift in (48, 32, 16, 0):
        out[model.row, used] = (low >> _U(shift)) & _U(0xFFFF)
        used += 1
    blocks = [out[i, :used[i]].astype("<u2").tobytes() for i in range(n)]
    plain = ids.astype("<u4")
    sums = [zlib.crc32(plain[i * steps:(i + 1) * steps].tobytes()) for i in range(n)]
    return b"".join(blocks), [len(b) for b in blocks], sums


def decode(data: bytes, sizes: list[int], sums: list[int], total: int) -> np.ndarray:
    """The ids that ``encode`` was given; ValueError if a block doesn't match its checksum."""
    if not total:
        return np.zeros(0, np.uint32)
    steps = min(BLOCK_IDS, total)
    n = len(sizes)
    words = np.concatenate([np.frombuffer(data, "<u2"), np.zeros(8, np.uint16)]).astype(_U)
    at = (np.cumsum(sizes) - sizes) // 2
    code = np.zeros(n, _U)
    for _ in range(4):
        code = code << _WORD | words[at]
        at += 1
    model = _Model(n)
    low, size = np.zeros(n, _U), np.full(n, ~_U(0))
    table = np.zeros((n, steps), np.int64)
    most = _U((1 << int(_TOTAL_BITS)) - 1)
    for t in range(steps):
        model.prepare(table)
        unit = size >> _TOTAL_BITS
        value = np.minimum((code - low) // unit, most).astype(np.int64)
        ids, source, start, width = model.find(value)
        low += unit * start.astype(_U)
        size = unit * width.astype(_U)
        while len(small := _overflowing(low, size)):
            code[small] = code[small] << _WORD | words[np.minimum(at[small], len(words) - 1)]
            at[small] += 1
            low[small] <<= _WORD
            size[small] <<= _WORD
        table[:, t] = ids
        model.update(ids, source)
    plain = table.ravel()[:total].astype("<u4")
    for i, expected in enumerate(sums):
        if zlib.crc32(plain[i * steps:(i + 1) * steps].tobytes()) != expected:
            raise ValueError(f"block {i} doesn't match its checksum")
    return plain
