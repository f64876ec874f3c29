"""Array views of text columns for work inside Arrow tasks: bytes, words and word hashes without per-row Python."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

SLICE_BYTES, SLICE_ROWS = 1 << 19, 1024  # small enough for the processor's cache
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
LONG_SPAN = 64
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LETTER = np.zeros(256, dtype=bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of up to 1,024 rows and about ``limit`` bytes of text (a longer text stands alone).

    Yields the rows, their UTF-8 bytes end to end, and the ``n + 1`` row offsets into them. Null texts are empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        every = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
            last = min(last, first + SLICE_ROWS)
            yield (
                batch.slice(first, last - first),
                every[bounds[first] : bounds[last]],
                bounds[first : last + 1] - bounds[first],
            )
            first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, starts and ends of the runs of bytes that ``inside`` (a table of 256 flags) accepts; rows split runs."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    accepted = np.concatenate([[False], inside[data], [False]])
    starting = accepted[1:-1] & ~accepted[:-2]
    ending = accepted[1:-1] & ~accepted[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starting[cuts] = accepted[1:-1][cuts]
    ending[cuts - 1] = accepted[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(starting), np.flatnonzero(ending) + 1
    return np.searchsorted(offsets, starts, side="right") - 1, starts, ends


@cache
def _power_table(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 .. count - 1, modulo 2^64; usual lengths are kept for the next call."""
    if count > 2 * SLICE_BYTES:
        return _power_table.__wrapped__(base, count)
    return _power_table(base, 2 * SLICE_BYTES)[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class RollingHash:
    """64-bit polynomial hashes of any spans of some bytes; equal bytes hash alike wherever they stand."""

    def __init__(self, data: np.ndarray):
        self.total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(MULTIPLIER, len(data)), out=self.total[1:])
        self.down = powers(INVERSE, len(data) + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.total[ends] - self.total[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hash of every window of ``size`` bytes."""
        count = max(len(self.total) - size, 0)
        return mixed((self.total[size:] - self.total[:count]) * self.down[:count] + np.uint64(size))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, eight bytes at a time; long spans go through BLAKE2b."""
    scale = data.itemsize
    data, starts, sizes = data.view(np.uint8), starts * scale, (ends - starts) * scale
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each place on
    out = mixed(sizes.astype(np.uint64) + np.uint64(MULTIPLIER))
    rest = np.flatnonzero((sizes > 0) & (sizes <= LONG_SPAN))
    done = 0
    while len(rest):
        left = np.minimum(sizes[rest] - done, 8)
        part = eight[starts[rest] + done] & FIRST_BYTES[left]
        out[rest] = mixed(out[rest] * np.uint64(MULTIPLIER) ^ part)
        done += 8
        rest = rest[sizes[rest] > done]
    long = np.flatnonzero(sizes > LONG_SPAN)
    if len(long):
        digests = (blake2b(data[a : a + n], digest_size=8).digest() for a, n in zip(starts[long].tolist(), sizes[long].tolist(), strict=True))
        out[long] = np.frombuffer(b"".join(digests), "<u8")
    return out


def unit_floats(values: np.ndarray) -> np.ndarray:
    """Uniform numbers strictly between 0 and 1 from hashed 64-bit values."""
    return ((values >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def rows_of(batch: pa.RecordBatch, names: list[str], **columns) -> pa.RecordBatch:
    """The named columns of ``batch`` with further columns after them."""
    return pa.RecordBatch.from_arrays(
        [*(batch.column(n) for n in names), *(v if isinstance(v, pa.Array) else pa.array(v) for v in columns.values())],
        names=[*names, *columns],
    )
