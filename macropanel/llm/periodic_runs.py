"""Periodic runs of words, found by string synchronising sets.

A run is a longest stretch of words that repeats with some least period, at least ``REPEATS`` times over. Runs with
periods from ``step`` to ``2 * step - 1`` are looked for at scale ``step``, for every power of two. There, windows of
``step`` words get hashed names, and a position is chosen when the least name around it stands at one of the two ends
of its surroundings. The choice depends on the words alone, so a run has chosen positions one period apart with equal
surroundings, and such pairs propose periods. Stretches that repeat with a much smaller period are known from smaller
scales and have no names here, which keeps the chosen positions few. Periods below ``SMALL`` are found by comparing
neighbours.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from macropanel.llm.text_arrays import MULTIPLIER, mixed, rows_of, text_slices

REPEATS, SMALL = 4, 4
NO_NAME = np.uint64(2**64 - 1)
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _spread(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers ``starts[i] .. starts[i] + sizes[i] - 1`` in line, and the ``i`` of each."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return starts[owner] + np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner], owner


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in line."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def _long_enough(first: np.ndarray, last: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Rows of start, end and period of the stretches ``first .. last`` in which words equal those one period on."""
    runs = np.stack([first, last + period, period], axis=1)
    return runs[runs[:, 1] - runs[:, 0] >= REPEATS * period]


def _small_periods(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Runs with periods below ``SMALL``, by comparing each word with the one so many places on."""
    found = []
    for period in range(1, SMALL):
        first, last = _stretches((words[:-period] == words[period:]) & (ends[:-period] == ends[period:]))
        runs = _long_enough(first, last, np.full(len(first), period))
        at = runs[:, 0]
        varied = np.full(len(at), period == 1)  # equal words have period 1 alone
        for shift in range(1, period):
            varied |= words[at] != words[at + shift]
        found.append(runs[varied])
    return np.concatenate(found)


def _runs_at_scale(words: np.ndarray, ends: np.ndarray, names: np.ndarray, periodic: np.ndarray, step: int) -> np.ndarray:
    """Runs with periods from ``step`` to ``2 * step - 1``.

    ``names`` identify windows of ``step`` words, and ``periodic`` marks those within a run of a much smaller period.
    """
    named = np.where(periodic, NO_NAME, names)
    least = _least_within(named, step + 1)
    size = len(least)
    chosen = (least != NO_NAME) & ((named[:size] == least) | (named[step:] == least))
    at = np.flatnonzero(chosen & (np.arange(size) + 2 * step <= ends[:size]))
    around = mixed(names[at] * np.uint64(MULTIPLIER) + names[at + step])
    order = np.lexsort((at, around))
    at, around = at[order], around[order]
    period = np.diff(at)
    pair = (around[1:] == around[:-1]) & (ends[at[1:]] == ends[at[:-1]]) & (period >= step) & (period < 2 * step)
    left, period = at[:-1][pair], period[pair]
    if not len(left):
        return np.empty((0, 3), np.int64)
    order = np.lexsort((left, period))
    left, period = left[order], period[order]
    # the pairs of a run overlap, and it goes on for less than ``step`` words before the first and after the last one
    apart = (np.diff(period) != 0) | (np.diff(left) > 2 * step)
    firsts, lasts = np.flatnonzero(np.append(True, apart)), np.flatnonzero(np.append(apart, True))
    period = period[firsts]
    low, high = np.maximum(left[firsts] - step, 0), np.minimum(left[lasts] + 3 * step, len(words) - period)
    place, owner = _spread(low, high - low + 1)  # one more place keeps neighbours apart
    other = np.minimum(place + period[owner], len(words) - 1)
    same = (place < high[owner]) & (words[place] == words[other]) & (ends[place] == ends[other])
    first, last = _stretches(same)
    return np.unique(_long_enough(place[first], place[last - 1] + 1, period[owner[first]]), axis=0)


def runs_of(words: np.ndarray, bounds: np.ndarray, least_length: int = 6) -> np.ndarray:
    """All runs in texts whose words, as numbers, lie end to end: rows of text, start, length and period, in order.

    ``bounds`` are the ``n + 1`` offsets of the texts. A run has its least period at least ``REPEATS`` times over and
    at least ``least_length`` words, and no neighbouring word continues it.
    """
    texts, sizes = np.arange(len(bounds) - 1), np.diff(bounds)
    names, step = mixed(words.astype(np.uint64) + np.uint64(1)), 1
    found = np.empty((0, 4), np.int64)
    while (longer := sizes >= REPEATS * step).any():
        if not longer.all():  # short texts have no runs with such periods
            keep = np.repeat(longer, sizes)
            words, names, texts, sizes = words[keep], names[keep], texts[longer], sizes[longer]
        starts = np.cumsum(sizes) - sizes
        ends = np.repeat(starts + sizes, sizes)
        runs = np.empty((0, 3), np.int64)
        if step == 1:
            runs = _small_periods(words, ends)
        elif step >= SMALL:
            known = found[(found[:, 3] * REPEATS <= step) & (found[:, 2] >= step) & np.isin(found[:, 0], texts)]
            first = starts[np.searchsorted(texts, known[:, 0])] + known[:, 1]
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, first + known[:, 2] - step + 1, -1)
            runs = _runs_at_scale(words, ends, names, np.cumsum(change[:-1]) > 0, step)
        text = np.searchsorted(starts, runs[:, 0], side="right") - 1
        rows = np.stack([texts[text], runs[:, 0] - starts[text], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
        found = np.concatenate([found, rows])
        names = np.append(mixed(names[:-step] * np.uint64(MULTIPLIER) + names[step:]), np.zeros(step, np.uint64))
        step *= 2
    found = found[found[:, 2] >= least_length]
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run repeats, joined by single spaces."""
    if not len(runs):
        return b" ".join(words)
    again = np.zeros(len(words), dtype=bool)
    for _, start, length, period in runs.tolist():
        again[start + period : start + length] = True
    return b" ".join([w for w, r in zip(words, again.tolist(), strict=True) if not r])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", least_length: int = 6) -> DataFrame:
    """``id_col, runs, collapsed``: each text's periodic runs, and its words without their repetitions.

    Words stand between ASCII white space and count from 0. ``runs`` is sorted by start and period; ``collapsed`` keeps
    the first period of every run, and joins the words by single spaces. A null or empty text has no runs and an empty
    ``collapsed``. Every row is judged alone, so repeated rows have equal results; an empty table gives no rows. Work
    grows with the length of a text times its logarithm, and memory with the longest text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            whole = data.tobytes()
            words = [whole[a:b].split() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            bounds = np.cumsum([0, *map(len, words)])
            numbers = defaultdict(count().__next__)
            found = runs_of(np.fromiter((numbers[w] for text in words for w in text), np.int64, bounds[-1]), bounds, least_length)
            cuts = np.searchsorted(found[:, 0], np.arange(len(words) + 1))
            texts = [_without_repeats(w, found[a:b]) for w, a, b in zip(words, cuts[:-1], cuts[1:], strict=True)]
            parts = pa.StructArray.from_arrays([pa.array(found[:, c]) for c in (1, 2, 3)], ["start", "length", "period"])
            yield rows_of(
                rows, [id_col], runs=pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), parts), collapsed=pa.array(texts, pa.binary()).cast(pa.string())
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, "text").mapInArrow(find, f"`{id_col}` {kind}, runs array<{RUN}>, collapsed string")


def run_summary(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per text: the number of runs, the longest one (the first of equals), and digests of runs and collapsed text."""
    rank = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"]))
    longest = F.array_min(rank)
    length = -longest["col1"]
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), longest["start"].alias("start"), length.alias("length"), longest["period"].alias("period"),
        F.floor(length * 1000 / longest["period"]).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
