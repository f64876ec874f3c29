"""Lossless coding of token ids: predictions of three orders are mixed and drive a range coder.

Ids are coded in blocks that know nothing of each other, each with a checksum. A block is cut into lanes of equal
length, and each step codes one id of every lane with one shared model, so that numpy works on whole arrays.
The model mixes three predictions of an id: how often it came so far (order 0), what followed the id before it
(order 1), and what followed the two ids before it (order 2). The weights of the mixture are learnt as well.
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np

BLOCK_IDS = 1 << 21
LANES, LEAST_STEPS = 4096, 256
TOTAL_BITS, WORD_BITS, LOW_BITS = 24, 16, 32
TOTAL = 1 << TOTAL_BITS
FLOOR = 16  # least share of an id in the order-0 prediction, which keeps at least TOTAL / FLOOR of the mixture
PAIR_BITS = 18
TRUST = 8
NEXT_TRUST = np.array([t >> 1 for t in range(TRUST)] + [min(t + 1, TRUST - 1) for t in range(TRUST)])  # after a miss, after a hit
REFRESH = 16
GUIDE_BITS = 11
GUIDE_STEPS = [1 << i for i in range(GUIDE_BITS - 4, -1, -1)]
BLOCK_HEADER = struct.Struct("<4sIIII")  # mark, ids, vocabulary, payload bytes, CRC-32 of the ids
MARK = b"ids1"


class Predictor:
    """The shared model; coder and decoder feed it the same ids and so hold the same state."""

    def __init__(self, vocabulary: int, lanes: int):
        if not 0 < vocabulary * FLOOR <= TOTAL // 2:
            raise ValueError(f"a vocabulary must have 1 to {TOTAL // 2 // FLOOR} ids")
        self.vocabulary, self.steps = vocabulary, 0
        self.seen = np.ones(vocabulary, dtype=np.int64)
        self.after_one = np.zeros(vocabulary, dtype=np.int64)  # id * TRUST + trust
        self.after_two = np.zeros(1 << PAIR_BITS, dtype=np.int64)
        self.outcomes = np.ones((TRUST * TRUST, 3), dtype=np.int64)
        self.outcomes[:, 0] = 4
        self.last, self.slot = np.zeros(lanes, dtype=np.int64), np.zeros(lanes, dtype=np.int64)
        self._refresh()

    def _refresh(self) -> None:
        spread = TOTAL - FLOOR * self.vocabulary
        total = np.concatenate([[0], np.cumsum(self.seen)])
        self.order0 = (total * (spread / total[-1])).astype(np.int64) + np.arange(self.vocabulary + 1) * FLOOR
        self.order0[-1] = TOTAL
        self.guide = np.searchsorted(self.order0, np.arange(1 << (TOTAL_BITS - GUIDE_BITS)) << GUIDE_BITS, side="right") - 1
        weight = self.outcomes * (TOTAL - TOTAL // FLOOR) // self.outcomes.sum(axis=1, keepdims=True)
        self.weight1, self.weight2 = weight[:, 1].copy(), weight[:, 2].copy()

    def predict(self) -> None:
        """Set the guesses of orders 1 and 2 for the next id of each lane, and the weights of all three orders."""
        one, two = self.after_one.take(self.last, mode="clip"), self.after_two.take(self.slot, mode="clip")
        self.trust1, self.trust2 = one & (TRUST - 1), two & (TRUST - 1)
        self.context = self.trust2 * TRUST + self.trust1
        self.one, self.two = one >> 3, two >> 3
        self.share1, self.share2 = self.weight1.take(self.context, mode="clip"), self.weight2.take(self.context, mode="clip")
        self.share0 = TOTAL - self.share1 - self.share2

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each lane's id within ``TOTAL``."""
        start = (self.order0.take(ids, mode="clip") * self.share0) >> TOTAL_BITS
        size = ((self.order0.take(ids + 1, mode="clip") * self.share0) >> TOTAL_BITS) - start
        past1, past2 = self.one - ids, self.two - ids
        start += self.share1 & (past1 >> 63)  # all bits are set where the guess lies before the id
        start += self.share2 & (past2 >> 63)
        self.hit1, self.hit2 = (past1 == 0).astype(np.int64), (past2 == 0).astype(np.int64)
        size += self.share1 * self.hit1
        size += self.share2 * self.hit2
        return start, size

    def find(self, place: np.ndarray) -> np.ndarray:
        """The id whose interval holds each lane's place."""
        low, high = np.minimum(self.one, self.two), np.maximum(self.one, self.two)
        bonus = np.where(self.one <= self.two, self.share1, self.share2)
        rest = place
        for guess, extra in ((low, bonus), (high, self.share1 + self.share2 - bonus)):
            begin = (self.order0.take(guess, mode="clip") * self.share0) >> TOTAL_BITS
            rest = np.minimum(rest, np.maximum(rest - extra, begin))  # places past a guess lose what it adds
        target = (((rest + 1) << TOTAL_BITS) - 1) / self.share0  # whole parts are exact below 2^53
        target = target.astype(np.int64)
        found = self.guide.take(target >> GUIDE_BITS, mode="clip")
        for step in GUIDE_STEPS:  # at most so many ids begin in one stretch of the guide
            found += step * (self.order0.take(found + step, mode="clip") <= target)
        return found

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids that came in the first lanes, of which ``interval`` was asked last."""
        lanes = len(ids)
        if lanes < len(self.one):
            return  # only the last step is short
        event = self.context * 3 + np.maximum(self.hit1, self.hit2 << 1)
        self.outcomes += np.bincount(event, minlength=self.outcomes.size).reshape(-1, 3)
        fresh = (ids << 3) + 1
        for table, place, guess, hit, trust in (
            (self.after_one, self.last, self.one, self.hit1, self.trust1), (self.after_two, self.slot, self.two, self.hit2, self.trust2)
        ):
            trusted = (guess << 3) + NEXT_TRUST.take((hit << 3) + trust, mode="clip")
            table[place] = np.where(trust == 0, fresh, trusted)
        np.add.at(self.seen, ids, 32)
        self.last, self.slot = ids, (self.last * 40503 + ids * 30011) & ((1 << PAIR_BITS) - 1)
        self.steps += 1
        if self.steps % REFRESH == 0 or self.steps & (self.steps - 1) == 0:
            self._refresh()


def _layout(count: int) -> tuple[int, int]:
    """Lanes of a block and their length; the last lanes may be one id shorter."""
    lanes = min(LANES, -(-count // LEAST_STEPS))
    return lanes, -(-count // lanes)


def _lane_starts(count: int) -> tuple[np.ndarray, int, int]:
    lanes, steps = _layout(count)
    long = count - lanes * (steps - 1)  # so many lanes have all steps
    sizes = np.full(lanes, steps - 1)
    sizes[:long] += 1
    return np.cumsum(sizes) - sizes, long, steps


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """One coded block of up to ``BLOCK_IDS`` ids below ``vocabulary``."""
    if not len(ids):
        return BLOCK_HEADER.pack(MARK, 0, vocabulary, 0, 0)
    source = ids.astype(np.int64)
    starts, long, steps = _lane_starts(len(ids))
    lanes = len(starts)
    model = Predictor(vocabulary, lanes)
    low, width = np.zeros(lanes, dtype=np.int64), np.full(lanes, 1 << (LOW_BITS + WORD_BITS), dtype=np.int64)
    words = np.zeros((lanes, 2 * steps + 3), dtype=np.int64)
    flat, filled = words.reshape(-1), np.arange(lanes) * words.shape[1]
    for step in range(steps):
        active = lanes if step < steps - 1 else long
        now = source[starts[:active] + step]
        model.predict()
        if active < lanes:
            now = np.concatenate([now, np.zeros(lanes - active, np.int64)])
        start, size = model.interval(now)
        part = width[:active] >> TOTAL_BITS
        low[:active] += part * start[:active]
        width[:active] = part * size[:active]
        small = np.flatnonzero(width < (1 << LOW_BITS))
        while len(small):
            value = low[small]
            flat[filled[small]] = value >> LOW_BITS
            filled[small] += 1
            low[small] = (value & ((1 << LOW_BITS) - 1)) << WORD_BITS
            width[small] <<= WORD_BITS
            small = small[width[small] < (1 << LOW_BITS)]
        model.learn(now[:active])
    for shift in (32, 16, 0):
        flat[filled] = (low >> shift) if shift == 32 else (low >> shift) & 0xFFFF
        filled += 1
    while (over := words >> WORD_BITS).any():  # carries go to the word before
        words &= 0xFFFF
        words[:, :-1] += over[:, 1:]
    sizes = filled - np.arange(lanes) * words.shape[1]
    used = np.arange(words.shape[1]) < sizes[:, None]
    payload = sizes.astype("<u4").tobytes() + words[used].astype("<u2").tobytes()
    return BLOCK_HEADER.pack(MARK, len(ids), vocabulary, len(payload), crc32(ids.astype("<u4").tobytes())) + payload


def decode_block(data: memoryview) -> tuple[np.ndarray, int]:
    """The ids of the block at the beginning of ``data``, and the block's length in bytes."""
    mark, count, vocabulary, size, check = BLOCK_HEADER.unpack_from(data)
    if mark != MARK or len(data) < BLOCK_HEADER.size + size:
        raise ValueError("no whole block of ids here")
    end = BLOCK_HEADER.size + size
    if not count:
        return np.empty(0, np.uint32), end
    starts, long, steps = _lane_starts(count)
    lanes = len(starts)
    sizes = np.frombuffer(data, "<u4", lanes, BLOCK_HEADER.size).astype(np.int64)
    words = np.frombuffer(data[BLOCK_HEADER.size + 4 * lanes : end], "<u2").astype(np.int64)
    words = np.concatenate([words, np.zeros(3, np.int64)])
    at = np.cumsum(sizes) - sizes
    code = words[at] << 32 | words[at + 1] << 16 | words[at + 2]
    at += 3
    width = np.full(lanes, 1 << (LOW_BITS + WORD_BITS), dtype=np.int64)
    out = np.empty(count, dtype=np.int64)
    model = Predictor(vocabulary, lanes)
    for step in range(steps):
        active = lanes if step < steps - 1 else long
        model.predict()
        part = width >> TOTAL_BITS
        now = model.find(np.minimum((code / part).astype(np.int64), TOTAL - 1))
        start, size = model.interval(now)
        code -= part * start
        width = part * size
        small = np.flatnonzero(width < (1 << LOW_BITS))
        while len(small):
            code[small] = code[small] << WORD_BITS | words[np.minimum(at[small], len(words) - 1)]
            at[small] += 1
            width[small] <<= WORD_BITS
            small = small[width[small] < (1 << LOW_BITS)]
        out[starts[:active] + step] = now[:active]
        model.learn(now[:active])
    ids = out.astype(np.uint32)
    if crc32(ids.astype("<u4").tobytes()) != check:
        raise ValueError("a block of ids is damaged")
    return ids, end
