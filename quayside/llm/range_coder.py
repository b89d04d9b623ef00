"""An adaptive context-mixing range coder for token ids.

Ids are coded in blocks. Every block starts from the same empty model and has a
checksum of its own, so a damaged block costs nothing but itself. All blocks of a
call advance together, one id of each per step, as elements of numpy arrays.

For each id the model guesses from the two ids before it (order 2) and from the one
before it (order 1). How often such guesses were right is counted in two contexts:
whether guesses exist and agree, and what came of the last two. The counts of both
are added to mix them. An id that no guess names is coded by the adaptive
frequency of its range of ids (order 0) and its place in that range.
"""

from __future__ import annotations

import zlib

import numpy as np

LONGEST_BLOCK = 4096
_BINS = 256  # ranges of ids with a frequency of their own
_SLOTS = 1024  # guesses that a block remembers for each order
_REFRESH = 64  # ids between two updates of the order-0 frequencies
_LEAST, _MOST = 1 << 32, 1 << 48  # the coder's span; all numbers stay exact in double precision

# The counts of the three events share an integer, with 12 bits for each: order 2 right, order 1 right, neither.
_FIELD = 4095
_ONES = 1 | 1 << 12 | 1 << 24


def _quotient(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a / b).astype(np.int64)


class _Model:
    def __init__(self, lanes: int, ids_below: int):
        self.lanes, self.lane = lanes, np.arange(lanes)
        self.shift = max(0, (ids_below - 1).bit_length() - 8)  # bits of an id's place in its range
        self.most = 1 << (21 - self.shift)
        self.guesses = np.zeros((2, lanes * _SLOTS), np.int32)  # id + 1; 0: none yet
        self.events = np.full((2, lanes * 16), _ONES, np.int64)
        self.bins = np.ones((_BINS, lanes), np.int64)
        self.last, self.earlier, self.past = np.zeros((3, lanes), np.int64)
        self.steps = 0

    def look(self) -> None:
        """Set the guesses for the next id and the mixed counts of what may come of them."""
        if self.steps % _REFRESH == 0:
            self._refresh()
        self.steps += 1
        mixed = (self.last * 40503 + self.earlier * 30011) >> 3
        self.slots = [(at & (_SLOTS - 1)) * self.lanes + self.lane for at in (mixed, self.last)]
        self.second, self.first = (g[at] for g, at in zip(self.guesses, self.slots))
        known = (self.second > 0) + 2 * (self.first > 0) + 4 * (self.first == self.second)
        self.contexts = [at * self.lanes + self.lane for at in (known, self.past)]
        self.counts = self.events[0][self.contexts[0]] + self.events[1][self.contexts[1]]
        self.sum = (self.counts * _ONES >> 24) & _FIELD

    def _refresh(self) -> None:
        sums = self.bins.sum(axis=0)
        while (large := sums > self.most).any():
            self.bins[:, large] = (self.bins[:, large] + 1) >> 1
            sums = self.bins.sum(axis=0)
        self.below = np.zeros((_BINS + 1, self.lanes), np.int64)
        np.cumsum(self.bins, axis=0, out=self.below[1:])
        self.below = self.below.reshape(-1)
        self.total = sums << self.shift
        sums = (self.events * _ONES >> 24) & _FIELD
        halved = ((self.events >> 1) & (_FIELD >> 1) * _ONES) | _ONES
        self.events = np.where(sums > 255, halved, self.events)

    def share(self, event: np.ndarray, missed: np.ndarray, start: np.ndarray, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and size of an id's part of the span, in units of ``sum * total``."""
        weight = self.counts >> 12 * event & _FIELD
        before = (self.counts * (_ONES << 12) >> 12 * event) & _FIELD
        return before * self.total + weight * start * missed, weight * np.where(missed, frequency, self.total)

    def learn(self, ids: np.ndarray, event: np.ndarray) -> None:
        for k in (0, 1):
            self.guesses[k][self.slots[k]] = ids + 1
            self.events[k][self.contexts[k]] += 8 << 12 * event
        self.bins.reshape(-1)[(ids >> self.shift) * self.lanes + self.lane] += 24
        self.last, self.earlier = ids, self.last
        self.past = (self.past & 3) << 2 | event


def encode_blocks(ids: np.ndarray, ids_below: int) -> tuple[int, list[bytes], list[int]]:
    """(block length, coded blocks, checksums) of ids from 0 to ``ids_below`` - 1; the last block may be shorter."""
    if not len(ids):
        return 0, [], []
    if ids_below > 1 << 20 or int(ids.max()) >= ids_below:
        raise ValueError("ids must be below ids_below, which is 2^20 at most")
    length = min(len(ids), LONGEST_BLOCK, max(256, -(-len(ids) // 1024)))
    lanes = -(-len(ids) // length)
    columns = np.zeros(lanes * length, np.int64)
    columns[: len(ids)] = ids
    columns = np.ascontiguousarray(columns.reshape(lanes, length).T)
    model = _Model(lanes, ids_below)
    low, span = np.zeros(lanes, np.int64), np.full(lanes, _MOST - 1)
    digits, used = np.zeros((lanes, 2 * length + 4), np.uint32), np.zeros(lanes, np.int64)
    for now in columns:
        model.look()
        missed = model.first != now + 1
        event = np.where(model.second == now + 1, 0, 1 + missed)
        missed = event == 2
        at = (now >> model.shift) * lanes + model.lane
        begin = model.below[at]
        frequency = model.below[at + lanes] - begin
        start, size = model.share(event, missed, (begin << model.shift) + (now & ((1 << model.shift) - 1)) * frequency, frequency)
        unit = _quotient(span, model.sum * model.total)
        low += unit * start
        span = unit * size
        while len(out := np.flatnonzero(span < _LEAST)):
            digits[out, used[out]] = low[out] >> 32  # 17 bits: the highest is a carry
            used[out] += 1
            low[out] = (low[out] & (_LEAST - 1)) << 16
            span[out] <<= 16
        model.learn(now, event)
    for place in (32, 16, 0):
        digits[model.lane, used] = low >> place & (0x1FFFF if place == 32 else 0xFFFF)
        used += 1
    while (carry := digits >> 16).any():
        digits &= 0xFFFF
        digits[:, :-1] += carry[:, 1:]
    coded = digits.astype("<u2")
    raw = ids.astype("<u4")
    return length, [coded[k, : used[k]].tobytes() for k in range(lanes)], [
        zlib.crc32(raw[k * length : (k + 1) * length]) for k in range(lanes)]


def decode_blocks(blocks: list[bytes], checksums: list[int], length: int, count: int, ids_below: int) -> np.ndarray:
    """The ``count`` ids of blocks made by ``encode_blocks``; raises ValueError if a checksum doesn't fit."""
    if not count:
        return np.empty(0, np.uint32)
    lanes = len(blocks)
    digits = np.zeros((lanes, max(map(len, blocks)) // 2 + 4), np.int64)
    for k, block in enumerate(blocks):
        digits[k, : len(block) // 2] = np.frombuffer(block, "<u2")
    model = _Model(lanes, ids_below)
    span = np.full(lanes, _MOST - 1)
    code, used = digits[:, 0] << 32 | digits[:, 1] << 16 | digits[:, 2], np.full(lanes, 3)
    columns = np.empty((length, lanes), np.int64)
    for step in range(length):
        model.look()
        unit = _quotient(span, model.sum * model.total)
        at = np.minimum(_quotient(code, unit), model.sum * model.total - 1)
        outer = _quotient(at, model.total)
        second = model.counts & _FIELD
        either = second + (model.counts >> 12 & _FIELD)
        missed = outer >= either
        event = (outer >= second) + missed.astype(np.int64)
        inner = _quotient((at - either * model.total) * missed, model.counts >> 24)
        sought, place = inner >> model.shift, model.lane
        for jump in (128, 64, 32, 16, 8, 4, 2, 1):
            place = place + jump * lanes * (model.below[place + jump * lanes] <= sought)
        begin = model.below[place]
        frequency = model.below[place + lanes] - begin
        begin <<= model.shift
        rest = _quotient(inner - begin, frequency)
        now = np.where(missed, _quotient(place, lanes) << model.shift | rest, np.where(event == 1, model.first, model.second) - 1)
        start, size = model.share(event, missed, begin + rest * frequency, frequency)
        code -= unit * start
        span = unit * size
        while len(out := np.flatnonzero(span < _LEAST)):
            code[out] = code[out] << 16 | digits[out, np.minimum(used[out], digits.shape[1] - 1)]
            used[out] += 1
            span[out] <<= 16
        now = np.clip(now, 0, ids_below - 1)  # only damaged blocks leave the range; their checksum tells
        model.learn(now, event)
        columns[step] = now
    ids = columns.T.reshape(-1)[:count].astype("<u4")
    for k, checksum in enumerate(checksums):
        if zlib.crc32(ids[k * length : (k + 1) * length]) != checksum:
            raise ValueError(f"block {k} is damaged")
    return ids
